"""Track step status so that an interrupted multi-step run can resume."""

import json
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession

from feedtrace.runtime import list_paths, create_literal_df, write_text
from feedtrace.sources.store import StoredTable


class StepLog:
    """Log of each step attempt's status (``success``, ``failed`` or ``skipped``), with details as JSON.

    If ``run_id`` is omitted, the ID of the incomplete unnamed run is reused. If there is none, a new ID is generated.
    """

    SCHEMA = "run_id string, step string, status string, detail string, finished_at timestamp"

    def __init__(self, spark: SparkSession, path: str, run_id: str | None = None):
        self.table = StoredTable(spark, path, self.SCHEMA)
        self._markers = None if run_id else f"{path}_unnamed_runs"
        self.run_id = run_id or self._resume_or_begin()

    def once(
        self, step: str, action: Callable[[str], dict[str, Any]]
    ) -> dict[str, Any]:
        """Return the step's report, running ``action`` only if the step has not yet succeeded in this run.

        The action receives a label for its appends that is stable across retries.
        """
        label = f"{self.run_id}-{step}"
        if (previous_result_df := self.table.read_labelled(label)) is not None:
            return json.loads(previous_result_df.first().detail)
        try:
            report = action(label)
        except Exception as error:
            self.record([step], "failed", {"error": str(error)})
            raise
        self.record([step], "success", report, label)
        return report

    def record(
        self, steps: list[str], status: str, detail: dict[str, Any], label: str = ""
    ) -> None:
        """Record the same status and detail for each of the given steps."""
        common_fields = {
            "run_id": self.run_id,
            "status": status,
            "detail": json.dumps(detail),
        }
        rows = [
            common_fields | {"step": step, "finished_at": datetime.now(UTC)}
            for step in steps
        ]
        self.table.append(create_literal_df(self.table.spark, rows, self.SCHEMA), label)

    def close(self) -> None:
        """Mark an unnamed run as complete so that the next one gets a new ID."""
        if self._markers:
            write_text(self.table.spark, f"{self._markers}/{self.run_id}.closed", "")

    def _resume_or_begin(self) -> str:
        marker_paths = list_paths(self.table.spark, self._markers, "*.{begun,closed}")
        marker_counts = Counter(PurePosixPath(path).stem for path in marker_paths)
        if incomplete_run_ids := [
            run_id for run_id, count in marker_counts.items() if count == 1
        ]:
            return incomplete_run_ids[0]
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        write_text(self.table.spark, f"{self._markers}/{run_id}.begun", "")
        return run_id
