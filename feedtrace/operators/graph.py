"""Graph algorithms implemented as iterative joins and aggregations over a table of directed edges.

All algorithms support arbitrary depth and terminate on cyclic graphs. Each pass runs several steps in one Spark query
and ends with a reliable checkpoint, which keeps the plan short and limits recomputation after executor loss to one pass.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.operators.groups import join_summary
from feedtrace.runtime import (
    repartition_across_cores,
    checkpoint,
    checkpoint_to_parquet,
    collect_aggregates,
    union_all,
)

STEPS_PER_PASS = 4
BROADCAST_THRESHOLD_BYTES = 32 << 20
HUB_DEGREE_THRESHOLD = 128
HUB_SALT_BUCKETS = 8

# A sketch is exact up to 2**10 vertices and has a standard error of about 3% above that.
REACH_SKETCH_BITS = 10

_ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class PropagationRule:
    """Defines how a ``value`` propagates along edges.

    ``combine`` aggregates the values received by a vertex and must be insensitive to duplicates. ``advance``
    transforms a value each time it crosses an edge.
    """

    combine: Callable[[Column], Column]
    advance: Callable[[Column], Column] = lambda value: value

    def merge_arrivals(self) -> list[Column]:
        """Return aggregates for a vertex's new ``value`` and ``is_news``, true if rows flagged ``arrives`` changed it."""
        value = F.col("value")
        new_value = self.combine(value)
        old_value = self.combine(F.when(~F.col("arrives"), value))
        return [
            new_value.alias("value"),
            (~new_value.eqNullSafe(old_value)).alias("is_news"),
        ]


class Graph:
    """Distinct ``src`` to ``dst`` edges, materialized once for repeated joins. Vertices may be of any orderable type.

    Edges are broadcast if their estimated size is within ``BROADCAST_THRESHOLD_BYTES`` and the session allows
    broadcasts. Otherwise a shuffle join is used, with salting for hubs (vertices with more than ``hub_edges`` outgoing
    edges). A hub's edges are split into shards and its rows into ``HUB_SALT_BUCKETS`` buckets, and each shard is joined
    to each bucket under a separate join key.
    """

    def __init__(self, edges: DataFrame, hub_edges: int = HUB_DEGREE_THRESHOLD):
        self.edges = checkpoint_to_parquet(edges)
        row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        stats = collect_aggregates(
            self.edges, size=F.count("*"), bytes=F.coalesce(F.sum(row_bytes), F.lit(0))
        )
        broadcast_enabled = not edges.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.size = stats["size"]
        self.is_broadcast = (
            broadcast_enabled and stats["bytes"] <= BROADCAST_THRESHOLD_BYTES
        )
        self.hub_edges = hub_edges
        outgoing = self.edges.withColumnRenamed("src", "vertex")
        self._outgoing = F.broadcast(outgoing) if self.is_broadcast else outgoing

    @cached_property
    def _sharding(self) -> tuple[DataFrame, DataFrame] | None:
        """The shard count per hub and the edges salted by ``shard`` and ``lane``, or None if no salting is needed."""
        if self.is_broadcast or self.size <= self.hub_edges:
            return None
        shard_counts = self._outgoing.groupBy("vertex").agg(
            F.ceil(F.count("*") / self.hub_edges).alias("shards")
        )
        if (hubs := checkpoint_to_parquet(shard_counts.filter("shards > 1"))).isEmpty():
            return None
        edges = self._outgoing.join(hubs, "vertex", "left").fillna({"shards": 1})
        salt_expr = (
            f"explode(sequence(0L, if(shards > 1, {HUB_SALT_BUCKETS - 1}, 0))) AS lane"
        )
        sharded = edges.selectExpr(
            "*", "pmod(xxhash64(dst), shards) AS shard", salt_expr
        )
        return hubs, checkpoint_to_parquet(sharded.drop("shards"))

    def vertices(self) -> DataFrame:
        """Return each distinct ``vertex`` that is the source or destination of an edge."""
        return self.edges.selectExpr("explode(array(src, dst)) AS vertex").distinct()

    def step(self, df: DataFrame) -> DataFrame:
        """Propagate each row along every outgoing edge of its ``vertex``, adding any edge attribute columns."""
        if self._sharding is None:
            joined = df.join(self._outgoing, "vertex")
        else:
            (hubs, edges), row_hash = self._sharding, F.xxhash64(*df.columns)
            # The lookup join puts all of a hub's rows in one partition, so repartition before replicating them per shard.
            salted = (
                df.join(hubs, "vertex", "left")
                .fillna({"shards": 1})
                .repartition(row_hash)
            )
            salted = salted.withColumn(
                "lane",
                F.when(
                    F.col("shards") > 1, F.pmod(row_hash, HUB_SALT_BUCKETS)
                ).otherwise(0),
            )
            replicated = salted.withColumn(
                "shard", F.expr("explode(sequence(0, shards - 1))")
            )
            joined = replicated.join(edges, ["vertex", "shard", "lane"])
        return joined.drop("vertex", "shards", "shard", "lane").withColumnRenamed(
            "dst", "vertex"
        )

    def spread(
        self,
        seeds: DataFrame,
        rule: PropagationRule,
        max_steps: float = math.inf,
        together: Sequence[str] = (),
    ) -> DataFrame:
        """Propagate each seed's ``value`` along the edges until convergence, or for at most ``max_steps``.

        ``seeds`` and the result both have ``vertex``, ``value`` and any key columns that identify separate searches.
        If each search has a single seed, pass its key columns as ``together``. With broadcast edges, such a search is
        no larger than the edge table, so it can stay in one partition for a whole pass with no shuffle between steps.
        """
        for state in self.passes(seeds, rule, max_steps, together):
            if state.filter("is_news").isEmpty():
                break
        return state.drop("is_news")

    def passes(
        self,
        seeds: DataFrame,
        rule: PropagationRule,
        max_steps: float = math.inf,
        together: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        """Yield the state of :meth:`spread` after each pass. ``is_news`` flags values that changed in the last step."""
        keys = [column for column in seeds.columns if column != "value"]
        state = seeds.groupBy(*keys).agg(
            rule.combine(F.col("value")).alias("value"), F.lit(True).alias("is_news")
        )
        if not max_steps:
            yield state
        while max_steps:
            steps = min(STEPS_PER_PASS, max_steps)
            if self.is_broadcast:
                state = self._step_state(
                    repartition_across_cores(state, *together) if together else state,
                    rule,
                    keys,
                    steps,
                )
            else:
                state = self._step_news(state, rule, keys, steps)
            state = checkpoint(state)
            max_steps -= steps
            yield state

    def _step_state(
        self, state: DataFrame, rule: PropagationRule, keys: Sequence[str], steps: int
    ) -> DataFrame:
        """Run each step on the full state. The query plan is linear, and cheap as long as no join needs a shuffle."""
        edges = self._outgoing.withColumnRenamed("vertex", "src")
        join_condition = F.expr("is_news AND vertex = src")
        is_incoming = F.expr(
            "explode(if(dst IS NULL, array(false), array(false, true)))"
        )
        column_updates = {
            "vertex": F.expr("if(arrives, dst, vertex)"),
            "value": F.when(F.col("arrives"), rule.advance(F.col("value"))).otherwise(
                F.col("value")
            ),
        }
        aggregates = rule.merge_arrivals()
        for _ in range(steps):
            messages = (
                state.join(edges, join_condition, "left")
                .withColumn("arrives", is_incoming)
                .withColumns(column_updates)
            )
            state = messages.groupBy(*keys).agg(*aggregates)
        return state

    def _step_news(
        self, state: DataFrame, rule: PropagationRule, keys: Sequence[str], steps: int
    ) -> DataFrame:
        """Run each step on the frontier only, so the full state is shuffled just once, at the end."""
        next_value = rule.combine(rule.advance(F.col("value"))).alias("value")
        step_results = [state.drop("is_news")]
        frontier = state.filter("is_news").drop("is_news")
        for _ in range(steps):
            frontier = self.step(frontier).groupBy(*keys).agg(next_value)
            step_results.append(frontier)
        messages = union_all(
            df.withColumn("arrives", F.lit(step == steps))
            for step, df in enumerate(step_results)
        )
        return messages.groupBy(*keys).agg(*rule.merge_arrivals())


_MIN_DEPTH = PropagationRule(F.min, lambda depth: depth + 1)
_MIN_RANK = PropagationRule(F.min)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with ``src`` and ``dst`` swapped."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def reach(graph: Graph, starts: DataFrame, max_depth: float = math.inf) -> DataFrame:
    """Return every reachable ``vertex`` and its minimum ``depth`` for each ``start`` in the single-column ``starts``."""
    if not graph.is_broadcast:
        return _reach_with_numeric_ids(graph, starts.toDF("vertex"), max_depth)
    seeds = starts.toDF("start").selectExpr("start", "start AS vertex", "0 AS value")
    return graph.spread(
        seeds, _MIN_DEPTH, max_depth, together=["start"]
    ).withColumnRenamed("value", "depth")


def _reach_with_numeric_ids(
    named_graph: Graph, starts: DataFrame, max_depth: float
) -> DataFrame:
    """Run :func:`reach` with shuffle joins, encoding vertices as numeric IDs and checkpointing only new pairs per pass."""
    vertices = named_graph.vertices().union(starts).distinct()
    vertex_ids = checkpoint_to_parquet(
        vertices.select("vertex", F.monotonically_increasing_id()).toDF("name", "id")
    )

    def map_vertices(
        df: DataFrame, columns: Sequence[str], from_column: str, to_column: str
    ) -> DataFrame:
        for column in columns:
            lookup = vertex_ids.select(F.col(from_column).alias(column), to_column)
            df = (
                df.join(lookup, column)
                .drop(column)
                .withColumnRenamed(to_column, column)
            )
        return df

    graph = Graph(
        map_vertices(
            named_graph.edges.select("src", "dst"), ["src", "dst"], "name", "id"
        ),
        named_graph.hub_edges,
    )
    seeds = map_vertices(starts.distinct(), ["vertex"], "name", "id").selectExpr(
        "vertex AS start", "vertex", "0 AS depth"
    )
    pass_results = [checkpoint_to_parquet(seeds)]
    depth = 0
    keys = ["start", "vertex"]
    while (
        depth < max_depth
        and not (frontier := pass_results[-1].filter(F.col("depth") == depth)).isEmpty()
    ):
        visited = union_all(pass_results).select(*keys)
        frontiers = []
        for depth in range(depth + 1, min(depth + STEPS_PER_PASS, max_depth) + 1):
            frontier = (
                graph.step(frontier.select(*keys))
                .select(*keys)
                .distinct()
                .join(visited, keys, "left_anti")
            )
            frontiers.append(frontier.withColumn("depth", F.lit(depth)))
        pass_results.append(
            checkpoint_to_parquet(
                union_all(frontiers).groupBy(*keys).agg(F.min("depth").alias("depth"))
            )
        )
    return map_vertices(union_all(pass_results), keys, "id", "name").select(
        *keys, "depth"
    )


def closure(graph: Graph, seeds: DataFrame, max_depth: float = math.inf) -> DataFrame:
    """Return each ``vertex`` reachable from the seeds with its minimum ``depth``. A seed's depth defaults to 0.

    Any other columns in ``seeds`` form the search key; seeds with the same key run as one multi-source search.
    """
    initial_depth = F.col("depth") if "depth" in seeds.columns else F.lit(0)
    depths = graph.spread(
        seeds.withColumn("value", initial_depth).drop("depth"), _MIN_DEPTH, max_depth
    )
    return depths.withColumnRenamed("value", "depth")


def shared_closure(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Compute :func:`closure` for many searches with few seeds each, traversing from each distinct seed only once."""
    keys = [column for column in seeds.columns if column != "vertex"]
    seed_to_search = Graph(
        seeds.select(
            F.col("vertex").alias("src"), F.struct(*keys).alias("dst")
        ).distinct()
    )
    reachable = reach(graph, seed_to_search.edges.select("src")).selectExpr(
        "start AS vertex", "vertex AS found", "depth"
    )
    # A seed may both reach many vertices and belong to many searches, so repartition before the fan-out to avoid skew.
    num_partitions = int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    results = seed_to_search.step(
        reachable.repartition(num_partitions, "found")
    ).selectExpr("vertex.*", "found AS vertex", "depth")
    return results.groupBy(*seeds.columns).agg(F.min("depth").alias("depth"))


def find_nearest_seeds(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Compute :func:`closure` with each vertex's nearest seed as ``origin``, breaking ties by the smallest seed."""
    initial_state = seeds.withColumn(
        "value", F.expr("struct(0 AS depth, vertex AS origin)")
    )
    rule = PropagationRule(
        F.min,
        lambda value: F.struct(
            (value["depth"] + 1).alias("depth"), value["origin"].alias("origin")
        ),
    )
    return graph.spread(initial_state, rule).select(*seeds.columns, "value.*")


def estimate_reach(graph: Graph) -> DataFrame:
    """Estimate how many other vertices can reach each ``vertex``.

    Vertices propagate fixed-size sketches of their ancestors, as in HyperANF, so reachable pairs are never
    materialized. Propagation stops once all sketches converge.
    """
    initial_sketches = (
        graph.vertices()
        .groupBy("vertex")
        .agg(F.theta_sketch_agg(F.xxhash64("vertex"), REACH_SKETCH_BITS))
    )
    rule = PropagationRule(lambda sketch: F.theta_union_agg(sketch, REACH_SKETCH_BITS))
    sketches = graph.spread(initial_sketches.toDF("vertex", "value"), rule)
    return sketches.select(
        "vertex", (F.theta_sketch_estimate("value") - 1).alias("reached_by")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, reset_probability: float = 0.15
) -> DataFrame:
    """Compute each vertex's unnormalized PageRank ``score`` with a damping factor of ``1 - reset_probability``."""
    endpoints = edges.selectExpr("posexplode(array(dst, src)) AS (leaves, src)")
    out_degrees = endpoints.groupBy("src").agg(F.sum("leaves").alias("degree"))
    # Zero-weight self-loops keep vertices with no incoming edges in the result.
    weighted_edges = join_summary(edges, out_degrees, ["src"]).selectExpr(
        "src", "dst", "1D / degree AS share"
    )
    graph = Graph(weighted_edges.union(out_degrees.selectExpr("src", "src", "0D")))

    score = (
        reset_probability + (1 - reset_probability) * F.expr("sum(score * share)")
    ).alias("score")
    scores = graph.edges.filter("share = 0").selectExpr("src AS vertex", "1D AS score")
    for iteration in range(1, iterations + 1):
        scores = graph.step(scores).groupBy("vertex").agg(score)
        if iteration % (2 * STEPS_PER_PASS) == 0:
            scores = checkpoint(scores)
    return scores


def longest_paths(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the maximum length (``level``) and maximum weight (``total``) of paths to each ``vertex`` in ``weights``.

    Paths start at vertices with no incoming edges. Both values are null for vertices on or downstream of a cycle.
    Levels are contiguous, so if no vertex is at level ``steps - 1``, those still increasing must depend on a cycle.
    """
    graph = Graph(edges.join(weights.withColumnRenamed("vertex", "dst"), "dst"))
    non_roots = graph.edges.selectExpr("dst AS vertex", "true AS fed").distinct()
    initial_value = "struct(0 AS level, if(fed, NULL, weight) AS total) AS value"
    rule = PropagationRule(
        lambda path: F.struct(
            F.max(path["level"]).alias("level"), F.max(path["total"]).alias("total")
        ),
        lambda path: F.struct(
            (path["level"] + 1).alias("level"),
            (path["total"] + F.col("weight")).alias("total"),
        ),
    )
    level = F.col("value.level")
    seeds = weights.join(non_roots, "vertex", "left").selectExpr(
        "vertex", initial_value
    )
    for pass_number, state in enumerate(graph.passes(seeds, rule), 1):
        steps = pass_number * STEPS_PER_PASS
        counts = collect_aggregates(
            state,
            rising=F.count_if(level == steps),
            just_stopped=F.count_if(level == steps - 1),
        )
        if not all(counts.values()):
            break
    return state.select(
        "vertex", F.when(level < steps, F.col("value")).alias("value")
    ).select("vertex", "value.*")


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label each ``vertex`` in either input with its connected component's smallest vertex (``component``) and ``size``.

    Each pass contracts every vertex into a nearby leader chosen by random rank, then repeats on the contracted graph.
    The graph shrinks by a constant factor each time, so even a long chain takes a logarithmic number of passes.
    """
    graph = Graph(
        edges.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        ).distinct()
    )
    endpoints = graph.edges.selectExpr("src AS vertex")
    contractions = []
    while graph.size:
        ranked = graph.edges.select(
            F.col("src").alias("vertex"), _rank("src", len(contractions)).alias("value")
        )
        leaders = next(graph.passes(ranked, _MIN_RANK)).selectExpr(
            "vertex", "value.id AS leader"
        )
        contractions.append(leaders)
        relabeled = graph.edges.join(leaders.toDF("src", "new_src"), "src").join(
            leaders.toDF("dst", "new_dst"), "dst"
        )
        graph = Graph(
            relabeled.selectExpr("new_src AS src", "new_dst AS dst")
            .filter("src != dst")
            .distinct()
        )

    contractions.insert(
        0,
        vertices.select("vertex")
        .union(endpoints)
        .distinct()
        .withColumn("leader", F.col("vertex")),
    )
    leaders = contractions.pop()
    while contractions:
        resolved = contractions.pop().join(
            leaders.toDF("leader", "final"), "leader", "left"
        )
        leaders = resolved.selectExpr("vertex", "coalesce(final, leader) AS leader")
    return _label_components(leaders)


def strong_components(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components that have two or more vertices.

    Each member ``vertex`` is returned with its component's smallest vertex (``component``) and ``size``.

    Forward and backward propagation finds each vertex's minimum-rank ancestor and descendant. If they are the same
    vertex, it identifies the component. An edge between vertices with different labels cannot be on a cycle, so those
    edges are dropped and the remaining subgraphs are searched again. Vertices with only short incoming or outgoing
    paths are trimmed first, which removes nearly all of a typical lineage graph.
    """
    bidirectional_expr = """inline(array(
        struct(struct(true AS forward, src AS id) AS src, struct(true AS forward, dst AS id) AS dst),
        struct(struct(false AS forward, dst AS id) AS src, struct(false AS forward, src AS id) AS dst)))"""
    graph = _trim_acyclic_vertices(
        Graph(edges.filter("src != dst").selectExpr(bidirectional_expr))
    )
    components = [
        graph.edges.selectExpr("src.id AS vertex", "src.id AS leader").filter("false")
    ]
    while graph.size:
        ranked = graph.vertices().withColumn(
            "value", _rank("vertex.id", len(components))
        )
        labels = (
            graph.spread(ranked, _MIN_RANK)
            .groupBy(F.col("vertex.id").alias("id"))
            .agg(
                F.expr("min(value.id) FILTER (WHERE vertex.forward) AS ancestor"),
                F.expr("min(value.id) FILTER (WHERE NOT vertex.forward) AS descendant"),
            )
        )
        components.append(
            labels.filter("ancestor = descendant").selectExpr(
                "id AS vertex", "ancestor AS leader"
            )
        )
        unassigned = labels.filter("ancestor != descendant").selectExpr(
            "id", "struct(ancestor, descendant) AS mark"
        )
        graph = _trim_acyclic_vertices(_filter_same_label_edges(graph, unassigned))
    return _label_components(union_all(components)).filter("size > 1")


def _rank(vertex_column: str, salt: int) -> Column:
    return F.struct(
        F.xxhash64(vertex_column, F.lit(salt)).alias("rank"),
        F.col(vertex_column).alias("id"),
    )


def _trim_acyclic_vertices(bidirectional_graph: Graph) -> Graph:
    """Keep only vertices with both a long incoming and a long outgoing path, which includes every vertex on a cycle."""
    if not bidirectional_graph.size:
        return bidirectional_graph
    frontier = bidirectional_graph.edges.selectExpr("dst AS vertex").distinct()
    for _ in range(2 * STEPS_PER_PASS):
        frontier = bidirectional_graph.step(frontier).distinct()
    direction_counts = frontier.groupBy(F.col("vertex.id").alias("id")).agg(
        F.count("*").alias("mark")
    )
    return _filter_same_label_edges(
        bidirectional_graph, checkpoint(direction_counts.filter("mark = 2"))
    )


def _filter_same_label_edges(bidirectional_graph: Graph, labels: DataFrame) -> Graph:
    """Keep only edges whose endpoints have the same label (``mark``)."""
    labeled_edges = bidirectional_graph.edges.join(
        labels.toDF("src_id", "src_mark"), F.expr("src.id = src_id")
    ).join(labels.toDF("dst_id", "dst_mark"), F.expr("dst.id = dst_id"))
    return Graph(labeled_edges.filter("src_mark = dst_mark").select("src", "dst"))


def _label_components(leaders: DataFrame) -> DataFrame:
    members = checkpoint(leaders)
    components = members.groupBy("leader").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return join_summary(members, components, ["leader"]).drop("leader")
