"""Plans for model builder metadata: nodes, documentation, dependencies, and build and test results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtrace.jobs.model_ingest import ingest_builder_files, ingest_model_metadata
from feedtrace.operators import builds, model_graph, models
from feedtrace.plans.folders import open_change_log, resolve_output_folder
from feedtrace.sources.artifacts import BuildArtifacts
from feedtrace.sources.tables import read_table, read_tables


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "build_nodes")


def _read_nodes_and_results(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "build_nodes", "build_results")


def model_metadata_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
) -> DataFrame:
    """Publish nodes, lineage, code links, tests and run times to the catalog; return one row per published node."""
    output = resolve_output_folder(spark, output)
    artifacts = BuildArtifacts.from_tables(spark, data_dir)
    result = ingest_model_metadata(
        artifacts, output, open_change_log(spark, output, change_log)
    )
    return result.rows.selectExpr(
        "node_id",
        "kind",
        "description",
        "dataset_urn",
        "code_url",
        "upstream_count",
        "column_count",
        "runs AS run_count",
        "last_status",
        "last_finished_at",
    )


def build_artifact_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
) -> DataFrame:
    """Publish models directly from the builder's manifest, catalog and run-result files; return one row per node."""
    output = resolve_output_folder(spark, output)
    files = read_table(spark, data_dir, "build_artifacts")
    return ingest_builder_files(
        files, output, open_change_log(spark, output, change_log)
    ).rows.selectExpr(
        "folder",
        "node_id",
        "kind",
        "dataset_urn",
        "code_url",
        "concat_ws(';', upstreams) AS upstreams",
        "concat_ws(';', transform(table_columns, c -> c.name || ':' || coalesce(c.data_type, ''))) AS column_list",
        "status",
        "failures",
        "execution_time",
    )


def model_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the warehouse schema and table of every model, source, seed and snapshot."""
    return models.dataset_nodes(_read_nodes(spark, data_dir)).select(
        "node_id", "schema_name", "relation"
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive table-level lineage from declared node dependencies."""
    return models.table_lineage(_read_nodes(spark, data_dir))


def document_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each node's physical columns with declared descriptions and types, and flag mismatches."""
    return models.document_columns(
        *read_tables(spark, data_dir, "build_nodes", "warehouse_tables")
    )


def apply_meta_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each node's ``has_pii``, ``tier`` and ``owner`` meta entries to catalog tags and owners."""
    return models.apply_meta_mapping(
        _read_nodes(spark, data_dir), models.STANDARD_META_RULES
    )


def model_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test coverage, including whether it has a tested key."""
    return models.model_test_coverage(_read_nodes(spark, data_dir))


def test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test result to its definition and the dataset under test."""
    return builds.test_outcomes(*_read_nodes_and_results(spark, data_dir))


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize build counts, statuses and durations per model."""
    return builds.model_performance(*_read_nodes_and_results(spark, data_dir))


def flaky_tests(spark: SparkSession, data_dir: str, min_flips: int = 2) -> DataFrame:
    """Find flaky data tests that repeatedly switch between passing and failing."""
    return builds.find_flaky_tests(
        read_table(spark, data_dir, "build_results"), min_flips
    )


def build_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of build time on bytes processed, for capacity planning."""
    return builds.fit_build_time_model(*_read_nodes_and_results(spark, data_dir))


def model_selection(
    spark: SparkSession,
    data_dir: str,
    selectors: Sequence[str] = ("+models/staging", "models/staging+", "+models/core"),
) -> DataFrame:
    """Resolve each build selector to the nodes it would build."""
    return model_graph.resolve_selectors(_read_nodes(spark, data_dir), selectors)


def build_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's depth in the dependency graph and the duration of the critical path ending at that node."""
    return model_graph.build_critical_path(*_read_nodes_and_results(spark, data_dir))


def failed_test_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models and reports potentially affected by each currently failing test."""
    return model_graph.failed_test_impact(*_read_nodes_and_results(spark, data_dir))


def outdated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List materialized models that need a rebuild because an upstream node was built more recently."""
    return model_graph.find_outdated_models(*_read_nodes_and_results(spark, data_dir))
