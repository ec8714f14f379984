"""Graph algorithms implemented as iterative joins. Iterations are materialized to shared storage to truncate lineage."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flagfall.functions import aliased_columns
from flagfall.operators.joins import (
    broadcast_if_small,
    join_lookup,
    prepare_for_skew_join,
)
from flagfall.operators.shapes import union_all
from flagfall.runtime.scratch import materialize

STEPS_PER_PLAN = 6

# A path's length and edge count are packed into one integer, so a single min() orders by both.
_EDGE_SLOTS = 2**16


def connected_components(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute connected components, treating each value of the ``within`` columns as a separate graph.

    ``edges`` link a ``node`` to a smaller ``root``. The result has the same columns and links every node directly to
    its component's minimum node, which has no row of its own. Iterations alternate the large-star and small-star
    steps of Kiveris et al. (2014), so the iteration count is logarithmic in the chain length.
    """

    def symmetrize(links: DataFrame) -> DataFrame:
        return links.selectExpr(
            *within, "stack(2, node, root, root, node) AS (node, root)"
        )

    def with_min_neighbour(links: DataFrame) -> DataFrame:
        min_neighbours = links.groupBy(*within, "node").agg(
            *aliased_columns(least="least(node, min(root))")
        )
        return links.join(prepare_for_skew_join(min_neighbours), [*within, "node"])

    def has_converged(links: DataFrame) -> bool:
        neighbours = (
            symmetrize(links)
            .groupBy(*within, "node")
            .agg(*aliased_columns(low="min(root)", high="max(root)"))
        )
        return neighbours.filter("low < node AND low < high").isEmpty()

    edges = materialize(edges.distinct())
    while not has_converged(edges):
        large_star = with_min_neighbour(symmetrize(edges)).filter("root > node")
        small_star = with_min_neighbour(
            large_star.selectExpr(*within, "root AS node", "least AS root")
        )
        relinked = small_star.selectExpr(
            *within, "if(root = least, node, root) AS node", "least AS root"
        )
        edges = materialize(relinked.distinct())
    return edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node`` from edges with a ``source``, ``target`` and positive ``weight``.

    Teleportation goes through a virtual node (null), so a step is one join and one sum with no global aggregate
    in between. Each step scales the error by ``damping``, which determines how many steps bring every rank within the
    relative ``tolerance``. Squaring the transition matrix halves that number, so the iteration count is logarithmic in
    it. The squared matrices are dense: this suits graphs of a few thousand nodes, regardless of the trip count.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.selectExpr("node", "double(NULL) AS rank")
    out_weights = edges.groupBy("source").agg(*aliased_columns(outflow="sum(weight)"))
    node_out_weights = nodes.selectExpr("node AS source").join(
        out_weights, "source", "left"
    )
    transitions = [
        edges.join(out_weights, "source").selectExpr(
            "source", "target", f"{damping}D * weight / outflow AS share"
        ),
        node_out_weights.selectExpr(f"""stack(3,
                source, NULL, if(outflow IS NULL, 1D, 1D - {damping}D),
                NULL, source, {damping}D / {node_count},
                NULL, NULL, (1D - {damping}D) / {node_count}
            ) AS (source, target, share)"""),
    ]
    steps = math.log(tolerance * (1 - damping) * damping / (4 * node_count), damping)
    num_partitions = nodes.sparkSession.sparkContext.defaultParallelism
    matrix = materialize(union_all(transitions))
    while steps > STEPS_PER_PLAN:
        matrix = materialize(
            _multiply_transitions(matrix.repartition(num_partitions, "source"), matrix)
        )
        steps = steps / 2
    distribution = matrix.filter("source IS NULL")
    for _ in range(math.ceil(steps) - 1):
        distribution = _multiply_transitions(distribution, matrix)
    # The virtual node holds the teleportation probability; drop it and normalize the rest to sum to 1.
    ranks = materialize(distribution.filter("target IS NOT NULL"))
    (total,) = ranks.selectExpr("sum(share)").first()
    return ranks.selectExpr("target AS node", f"share / {total}D AS rank")


def _multiply_transitions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two transition matrices."""
    next_hops = broadcast_if_small(right.toDF("via", "end", "onward_share"))
    grouped = left.join(next_hops, expr("target <=> via")).groupBy(
        "source", col("end").alias("target")
    )
    return grouped.agg(*aliased_columns(share="sum(share * onward_share)"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``length``, and the fewest ``edges`` at that length, for all connected pairs of nodes.

    Edges have a ``source``, a different ``target`` and a positive integer ``length``. Each iteration doubles the hop
    limit. A shortest path over the limit starts with one exactly at the limit, so only those paths are extended.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    packed_min = f"min(length * {_EDGE_SLOTS}L + edges)"
    agg_exprs = aliased_columns(
        length=f"{packed_min} DIV {_EDGE_SLOTS}",
        edges=f"int({packed_min} % {_EDGE_SLOTS})",
    )
    paths = materialize(
        edges.selectExpr("source", "target", "bigint(length) AS length", "1 AS edges")
    )
    max_hops = 1
    while not (frontier := paths.filter(f"edges = {max_hops}")).isEmpty():
        prefixes = frontier.selectExpr(
            "source", "target AS via", "length AS spent"
        ).repartition(num_partitions, "source")
        joined = join_lookup(
            prefixes, paths.withColumnRenamed("source", "via"), "via", "inner"
        ).filter("source != target")
        extended = joined.selectExpr(
            "source",
            "target",
            "spent + length AS length",
            f"{max_hops} + edges AS edges",
        )
        paths = materialize(
            paths.unionByName(extended).groupBy("source", "target").agg(*agg_exprs)
        )
        max_hops = max_hops * 2
    return paths
