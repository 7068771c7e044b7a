import random
from itertools import pairwise

from pyspark.sql import functions as F

from feedtrace.llm.components import with_connected_components
from feedtrace.llm.frames import find_hot_keys, salted_join
from tests.llm.corpus import make_df
from tests.support import settings


def reference_components(vertices, edges):
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in vertices}


def test_components_of_chain_star_and_isolated_vertices(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 600)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    vertices_df = make_df(
        spark,
        [(vertex, vertex + 5000) for vertex in range(1000)],
        "vertex long, first_id long",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_connected_components(
            vertices_df, make_df(spark, edges, "a long, b long")
        ).collect()
    assert {
        row.vertex: row.component_id - 5000 for row in actual
    } == reference_components(range(1000), edges)


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 > 0, -1, id) AS key")
    key_counts_df = skewed_df.groupBy("key").count()
    joined_df = salted_join(
        skewed_df,
        key_counts_df.selectExpr("key", "key * 2 AS value"),
        "key",
        find_hot_keys(key_counts_df),
        salt_by="id",
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.expr("value = key * 2")).alias("n"))
        .collect()
    )
    assert sum(row.n for row in partition_counts) == 30_000
    assert max(row.n for row in partition_counts) < 30_000 / 4
