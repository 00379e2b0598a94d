"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's neighbours are never collected in one place, and a
chain is contracted in a number of steps that is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from keepline.llm.frames import checkpoint_and_release_shuffles
from keepline.operators.joins import join_lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the (`left`, `right`) pairs to `root`, its component's smallest node. Roots get no row."""
    edges = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = checkpoint_and_release_shuffles(edges.where("node > root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_release_shuffles(
            _small_star(checkpoint_and_release_shuffles(_large_star(edges)))
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, points_down)"
    )
    degrees = endpoints.groupBy("id").agg(
        bool_or("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees.where("points_down AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that neighbour is smaller than the target."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return (
        join_lookup(edges, min_neighbours, ["root"])
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, min_neighbours, ["node"])
        .select(node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )
