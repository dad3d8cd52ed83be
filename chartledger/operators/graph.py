"""Iterative graph algorithms built on joins and aggregations, so a node's neighbours are never collected in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.rows import union_by_name
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize, replace_materialized

STEPS_PER_TABLE = 5
_TABLES_PER_UNION = 64


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    steps_per_table: int = STEPS_PER_TABLE,
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing the state periodically to truncate lineage and limit recomputation."""
    checkpoint = None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % steps_per_table == 0 or iteration == iterations:
            state = checkpoint = (
                materialize(state)
                if checkpoint is None
                else replace_materialized(checkpoint, state)
            )
    return state


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (``a``, ``b``) followed by its reverse in a single pass, preserving the other columns."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        F.inline(both_directions),
        *(name for name in edges.columns if name not in ("a", "b")),
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its ``root``, the smallest node in its connected component.

    Roots themselves are excluded. Uses the large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): path lengths halve on every iteration, and the edge count never grows.
    """
    non_loop_edges = input_edges.filter(F.col("a") != F.col("b"))
    edges = materialize(
        non_loop_edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_forest_of_stars(edges):
        root_parents = _get_min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = skew_join(edges, root_parents, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        relinked_node = F.when(
            F.col("root") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("root"))
        joined = skew_join(large_star, _get_min_neighbours(large_star), "node")
        edges = replace_materialized(
            edges,
            joined.select(
                relinked_node.alias("node"), F.col("lowest").alias("root")
            ).distinct(),
        )
    return edges


def compute_hop_distances(
    starts: DataFrame, get_neighbours: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``node`` reachable from ``starts`` with its minimum ``hops``, using breadth-first search.

    ``get_neighbours`` takes nodes and returns their adjacent nodes; the graph must be undirected. Only the current
    frontier is expanded, so each edge is traversed twice in total.
    """
    levels = [
        materialize(starts.select("node").distinct().withColumn("hops", F.lit(0)))
    ]
    while not levels[-1].isEmpty():
        # In an undirected graph, a neighbour is either unvisited or in one of the last two levels.
        frontier = (
            get_neighbours(levels[-1].select("node"))
            .distinct()
            .join(union_by_name(levels[-2:]), "node", "left_anti")
        )
        levels.append(materialize(frontier.withColumn("hops", F.lit(len(levels)))))
    while len(levels) > _TABLES_PER_UNION:
        batches = (
            levels[start : start + _TABLES_PER_UNION]
            for start in range(0, len(levels), _TABLES_PER_UNION)
        )
        levels = [materialize(union_by_name(batch)) for batch in batches]
    return union_by_name(levels)


def follow(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct ``node`` values one hop from ``nodes`` along directed edges (``a``, ``b``)."""
    return (
        skew_join(edges, nodes.toDF("a"), "a", "left_semi")
        .select(F.col("b").alias("node"))
        .distinct()
    )


def page_rank(
    edges: DataFrame, num_nodes: int, damping: float, iterations: int
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` over edges from ``source`` to ``target``, weighted by ``share``.

    Every node must have at least one incoming and one outgoing edge.
    """
    uniform_score = 1 / max(num_nodes, 1)
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = skew_join(
            edges, scores.withColumnRenamed("id", "source"), "source"
        )
        return contributions.groupBy(F.col("target").alias("id")).agg(
            updated_score.alias("score")
        )

    initial_scores = (
        edges.select(F.col("source").alias("id"))
        .distinct()
        .withColumn("score", F.lit(uniform_score))
    )
    return iterate(initial_scores, update_scores, iterations)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots and no root has a root of its own."""
    endpoints = union_by_name(
        [
            edges.selectExpr("node", "1 AS is_leaf"),
            edges.selectExpr("root AS node", "0 AS is_leaf"),
        ]
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return degrees.filter("is_leaf = 1 AND edges > 1").isEmpty()
