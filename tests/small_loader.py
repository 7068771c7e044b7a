"""A minimal loader snapshot with one workspace and one destination, for job tests."""

import json

from feedtrace.sources.snapshots import LoaderSnapshot
from tests.support import table


def make_binding(binding_id, connection_id="c", task="task"):
    return dict(
        binding_id=binding_id,
        airflow_dag="dag",
        airflow_task=task,
        airbyte_connection_id=connection_id,
    )


def make_loader_snapshot(spark, dataset, **table_by_connection):
    """Build a snapshot in which each given connection writes one table in ``p.<dataset>``."""
    connections = [
        dict(
            connection_id=key,
            status="active",
            workspace_id="w",
            destination_id="d",
            streams=[dict(name=name)],
        )
        for key, name in table_by_connection.items()
    ]
    resources = [
        dict(resource_id="w", kind="workspace", name="Default Workspace"),
        dict(
            resource_id="d",
            kind="destination",
            configuration=json.dumps(dict(project_id="p", dataset_id=dataset)),
        ),
    ]
    return LoaderSnapshot(
        table(spark, "sync_connections", connections),
        table(spark, "sync_resources", resources),
    )
