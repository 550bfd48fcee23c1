"""Connected components for skewed graphs, where a single node may have a large share of all edges.

Implements Borůvka's contraction using only aggregations and joins. Partial aggregation reduces a
high-degree node's edges before the shuffle, and adaptive query execution splits skewed join partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.steps import Materializer, with_join_hint


def merge_components(
    nodes: DataFrame, edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign the same `component` to all nodes whose components are connected by (`left`, `right`) `edges`.

    Each iteration merges every component that has an edge with its smallest neighbour, which at least
    halves the number of such components.
    """
    while not edges.isEmpty():
        symmetric_edges = edges.select(
            F.stack(F.lit(2), "left", "right", "right", "left").alias(
                "node", "neighbour"
            )
        )
        roots = with_join_hint(
            _find_roots(
                materialize(
                    symmetric_edges.groupBy("node").agg(
                        F.min("neighbour").alias("parent")
                    )
                ),
                materialize,
            )
        )
        nodes = materialize(_replace_with_parents(nodes, "component", roots))
        contracted_edges = _replace_with_parents(
            _replace_with_parents(edges, "left", roots), "right", roots
        )
        edges = materialize(
            contracted_edges.filter(F.col("left") != F.col("right")).distinct()
        )
    return nodes


def _find_roots(parents: DataFrame, materialize: Materializer) -> DataFrame:
    """Resolve each node's root by pointer jumping. If two nodes point to each other, the smaller is the root."""
    while True:
        node = F.col("node")
        parent = F.col("parent")
        grandparent = F.col("above")
        new_parent = F.when(grandparent == node, F.least(node, parent)).otherwise(
            grandparent
        )
        with_grandparents = _replace_with_parents(
            parents.withColumn("above", parent), "above", with_join_hint(parents)
        )
        parents = materialize(
            with_grandparents.select(
                "node",
                new_parent.alias("parent"),
                (new_parent != parent).alias("moved"),
            )
        )
        if parents.filter("moved").isEmpty():
            return parents


def _replace_with_parents(
    df: DataFrame, column_name: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `column_name` with its parent, leaving nodes without a parent unchanged."""
    joined = df.join(
        parents.select(
            F.col("node").alias(column_name), F.col("parent").alias("followed")
        ),
        column_name,
        "left",
    )
    return joined.withColumn(column_name, F.coalesce("followed", column_name)).drop(
        "followed"
    )
