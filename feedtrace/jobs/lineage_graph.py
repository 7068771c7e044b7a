"""Store scheduler, loader and model builder lineage as a single graph."""

from pyspark.sql import DataFrame

from feedtrace.operators.bindings import get_resolved_jobs
from feedtrace.operators.cross_tool import end_to_end_edges, graph_entities
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.store import overwrite_table


def build_lineage_graph(
    dags: DataFrame,
    bindings: DataFrame,
    loader: LoaderSnapshot,
    nodes: DataFrame,
    output: str,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``edges`` and ``entities`` tables under ``output`` and return both."""
    edges_df = overwrite_table(
        end_to_end_edges(dags, get_resolved_jobs(bindings, loader), nodes),
        f"{output}/edges",
    )
    return edges_df, overwrite_table(graph_entities(edges_df), f"{output}/entities")
