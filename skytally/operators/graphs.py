"""Graph algorithms as joins over a table of edges from `source` to a different `target`.

Each runs until it has converged, with no limit on the number of passes, and checkpoints between
passes. Where there is a `within`, the table holds one graph per value of those columns, and all
graphs advance together. No column may be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.joins import broadcast_if_small
from skytally.sources.shared import checkpoint, keep_as_table

_PAGERANK_STEPS_PER_CHECKPOINT = 7


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """The PageRank `score` of every `node`, each within a relative `tolerance`; they add up to 1.

    A node passes its score on in proportion to its edges' `weight`, or equally to all nodes if it
    has none. The latter only rescales the solution, so x = 1 + damping * received(x) is solved
    without it and normalized at the end. In that form the largest change of a step bounds every
    node's relative error, which gives the stopping rule.
    """
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    shares = checkpoint(edges.select("source", "target", share.alias("share")))
    nodes = shares.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    # A weightless loop keeps a node that receives nothing, and carries its previous score along.
    links = broadcast_if_small(
        checkpoint(shares.union(nodes.select("source", "source", F.lit(0.0))))
    )

    score = (1 + damping * F.sum(F.col("score") * F.col("share"))).alias("score")
    previous = F.sum(F.when(F.col("source") == F.col("target"), F.col("score"))).alias(
        "previous"
    )
    scores = nodes.withColumn("score", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(_PAGERANK_STEPS_PER_CHECKPOINT):
            scores = scores.join(links, "source").groupBy("target").agg(score, previous)
            scores = scores.withColumnRenamed("target", "source")
        scores = checkpoint(scores)
        change, total = scores.agg(
            F.max(F.abs(F.col("score") - F.col("previous"))), F.sum("score")
        ).first()
        if change is None or 2 * change <= tolerance * (1 - change):
            return scores.select(
                F.col("source").alias("node"), (F.col("score") / total).alias("score")
            )


def connected_components(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Every `node` with its `component`: the smallest node that it is connected to, in any direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node. The
    number of passes grows with the logarithm of a component's length, not with the length.
    """
    links = edges.selectExpr(
        *within, "greatest(source, target) AS node", "least(source, target) AS parent"
    )
    while True:
        links = checkpoint(_small_star(_large_star(links, within), within))
        if _is_star_forest(links, within):
            members = links.select(
                *within, F.explode(F.array("node", "parent")).alias("node"), "parent"
            )
            return members.distinct().withColumnRenamed("parent", "component")


def _symmetrize_edges(links: DataFrame, within: Sequence[str]) -> DataFrame:
    return links.select(
        *within,
        F.stack(F.lit(2), "node", "parent", "parent", "node").alias("node", "neighbour")
    )


def _large_star(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    smallest = F.least(
        "node", F.min("neighbour").over(Window.partitionBy(*within, "node"))
    )
    neighbours = _symmetrize_edges(links, within).withColumn("parent", smallest)
    larger = neighbours.filter(F.col("neighbour") > F.col("node"))
    return larger.select(*within, F.col("neighbour").alias("node"), "parent")


def _small_star(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    hooked = links.withColumn(
        "smallest", F.min("parent").over(Window.partitionBy(*within, "node"))
    )
    moved = hooked.selectExpr(
        *within, "explode(array(node, parent)) AS node", "smallest AS parent"
    )
    return moved.filter(F.col("node") != F.col("parent")).distinct()


def _is_star_forest(links: DataFrame, within: Sequence[str]) -> bool:
    """True if every node with a smaller neighbour has no other neighbour."""
    unsettled = (F.count("*") > 1) & F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(links, within)
        .groupBy(*within, "node")
        .agg(unsettled.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def shortest_paths(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """The least number of `hops` from every `source` to every other `target` that it reaches.

    A breadth-first search from all nodes at once, in which only the pairs at the greatest known
    distance are extended. While those are many, they are extended by one edge. Once they are no
    more than the edges, they are extended by whole known paths, which doubles the distance in a
    pass: a long thin tail costs a few passes instead of one per hop.
    """
    pair = [*within, "source", "target"]
    direct = keep_as_table(edges.select(*pair).distinct().withColumn("hops", F.lit(1)))
    edge_count = direct.count()
    known = direct
    frontier = direct
    depth = 1
    frontier_count = edge_count
    while frontier_count:
        steps, reach = (known, depth) if frontier_count <= edge_count else (direct, 1)
        # These tables compress so well that their files' size would pass for a broadcast far too long.
        onward = steps.withColumnRenamed("source", "via").hint("merge")
        longer = frontier.select(*within, "source", F.col("target").alias("via")).join(
            onward, [*within, "via"]
        )
        best = (
            longer.filter("source != target")
            .groupBy(*pair)
            .agg((F.min("hops") + depth).alias("hops"))
        )
        found = keep_as_table(best.join(known.hint("merge"), pair, "anti"))
        depth += reach
        known = known.union(found)
        frontier = found.filter(F.col("hops") == depth)
        frontier_count = frontier.count()
    return known
