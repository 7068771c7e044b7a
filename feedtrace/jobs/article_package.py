"""Model builder package metadata for the article models: nodes, tables and build results."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedtrace.conventions import SOURCE_TABLES
from feedtrace.operators.articles import DIM_MODEL, RAW_COLUMN_MAPPING, STAGING_SOURCES
from feedtrace.operators.models import dataset_nodes
from feedtrace.operators.quality import Check
from feedtrace.runtime import create_literal_df, write_text
from feedtrace.sources.builder_files import CATALOG, MANIFEST, RUN_RESULTS
from feedtrace.sources.tables import SCHEMAS

PACKAGE = "articles"

MODEL_DESCRIPTIONS = {
    "stg_hot_articles": "Every loaded item of the front-page feeds, keyed and renamed.",
    "stg_newest_articles": "Every loaded item of the newest-article feeds, keyed and renamed.",
    DIM_MODEL: "Each distinct article row of either feed.",
}
COLUMN_DESCRIPTIONS = {
    "uid": "Hash of the item's guid.",
    "title": "Headline as the feed gave it.",
    "username": "Who submitted the article.",
    "url": "The item's own page.",
    "redirect_url": "The page that the item links to.",
    "published_at": "When the article was published, as text in the feed's format.",
}


@dataclass(frozen=True)
class BuildTarget:
    """Source and target datasets for a build. Any ``target`` other than ``prod`` writes to ``tmp_``-prefixed datasets."""

    source_dataset: str
    target_dataset: str
    target: str = "dev"
    staging_dataset: str | None = None
    project: str = "spark_catalog"


class ArticlePackage:
    """Metadata for a single build of the package. ``dataset_of`` maps each source and model to its dataset."""

    def __init__(
        self, spark: SparkSession, target: BuildTarget, checks: Sequence[Check]
    ):
        self.spark = spark
        self.target = target
        self.invocation_id = str(uuid.uuid4())
        self._checks = list(dict.fromkeys(checks))
        self._results: list[dict[str, Any]] = []
        node_rows = [
            self._placed(name) for name in (*SOURCE_TABLES, *MODEL_DESCRIPTIONS)
        ]
        nodes_df = create_literal_df(spark, node_rows, SCHEMAS["build_nodes"])
        self.dataset_of: dict[str, str] = dict(
            dataset_nodes(nodes_df).select("name", "schema_name").collect()
        )

    def record_model(self, model: str, elapsed_seconds: float) -> None:
        """Record a successful model build."""
        self._record(
            _get_node_id(model), status="success", execution_time=elapsed_seconds
        )

    def record_check(self, check: Check, status: str, failures: int) -> None:
        """Record the result of a data quality check."""
        self._record(
            _get_node_id(_get_test_name(check)), status=status, failures=failures
        )

    def write_artifacts(
        self, relations: Mapping[str, DataFrame], artifacts_dir: str
    ) -> None:
        """Write the manifest, a catalog of the given relations and the run results in the model builder's format."""
        nodes = [
            *map(self._model, MODEL_DESCRIPTIONS),
            *map(self._test, self._checks),
            *map(self._node, SOURCE_TABLES),
        ]
        tables = [self._table(name, df) for name, df in relations.items()]
        metadata = {
            "invocation_id": self.invocation_id,
            "generated_at": datetime.now(UTC).isoformat(),
        }
        files = {
            MANIFEST: _index_by_node_id(nodes),
            CATALOG: _index_by_node_id(tables),
            RUN_RESULTS: {"results": self._results},
        }
        for name, content in files.items():
            write_text(
                self.spark,
                f"{artifacts_dir}/{name}",
                json.dumps({"metadata": metadata, **content}),
            )

    def _record(self, node_id: str, **result_fields: Any) -> None:
        timing = [{"name": "execute", "completed_at": datetime.now(UTC).isoformat()}]
        self._results.append({"unique_id": node_id, "timing": timing, **result_fields})

    def _placed(self, name: str) -> dict[str, Any]:
        """Return the ``build_nodes`` fields used to resolve the dataset of a source or model."""
        return {
            "kind": _get_resource_type(name),
            "name": name,
            "dataset": (
                self.target.source_dataset
                if name in SOURCE_TABLES
                else self.target.target_dataset
            ),
            "target_name": self.target.target,
            "staging_dataset": self.target.staging_dataset,
            "layer": _get_layer(name),
        }

    def _node(self, name: str) -> dict[str, Any]:
        namespace = {
            "database": self.target.project,
            "schema": self.dataset_of.get(name),
        }
        return dict(
            namespace,
            unique_id=_get_node_id(name),
            resource_type=_get_resource_type(name),
            package_name=PACKAGE,
            name=name,
        )

    def _model(self, name: str) -> dict[str, Any]:
        return self._node(name) | {
            "original_file_path": f"models/{_get_layer(name)}/{name}.sql",
            "description": MODEL_DESCRIPTIONS[name],
            "config": {
                "enabled": True,
                "materialized": "view" if name in STAGING_SOURCES else "table",
            },
            "depends_on": {
                "nodes": [_get_node_id(parent) for parent in _get_parents(name)]
            },
            "columns": {
                column: {
                    "name": column,
                    "data_type": "STRING",
                    "description": description,
                }
                for column, description in COLUMN_DESCRIPTIONS.items()
            },
        }

    def _test(self, check: Check) -> dict[str, Any]:
        test_target = {
            "depends_on": {"nodes": [_get_node_id(check.model)]},
            "column_name": check.column,
        }
        return (
            self._node(_get_test_name(check))
            | test_target
            | {"test_metadata": {"name": check.test}}
        )

    def _table(self, name: str, df: DataFrame) -> dict[str, Any]:
        column_mapping = (
            RAW_COLUMN_MAPPING
            if name in STAGING_SOURCES
            else dict(zip(df.columns, df.columns))
        )
        parents = [
            f"{self.target.project}.{self.dataset_of[parent]}.{parent}"
            for parent in _get_parents(name)
        ]
        return {
            "unique_id": _get_node_id(name),
            "metadata": {
                "database": self.target.project,
                "schema": self.dataset_of[name],
                "name": name,
            },
            "columns": {
                column: {"name": column, "type": data_type.upper(), "index": index}
                for index, (column, data_type) in enumerate(df.dtypes, 1)
            },
            "column_map": [
                {"dst_column": column, "src_table": parent, "src_column": source_column}
                for parent in parents
                for column, source_column in column_mapping.items()
            ],
        }


def _index_by_node_id(entries: Sequence[dict[str, Any]]) -> dict[str, Any]:
    nodes = {entry["unique_id"]: entry for entry in entries}
    sources = {key: nodes.pop(key) for key in list(nodes) if key.startswith("source.")}
    return {"nodes": nodes, "sources": sources}


def _get_parents(name: str) -> list[str]:
    if name == DIM_MODEL:
        return list(STAGING_SOURCES)
    return [STAGING_SOURCES[name]] if name in STAGING_SOURCES else []


def _get_resource_type(name: str) -> str:
    return (
        "source"
        if name in SOURCE_TABLES
        else "model" if name in MODEL_DESCRIPTIONS else "test"
    )


def _get_layer(name: str) -> str:
    return "staging" if name in STAGING_SOURCES else "core"


def _get_node_id(name: str) -> str:
    return f"{_get_resource_type(name)}.{PACKAGE}.{name}"


def _get_test_name(check: Check) -> str:
    return f"{check.test}_{check.model}_{check.column}"
