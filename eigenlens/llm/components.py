"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.operators.skew import lookup_join


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. any node that points to a root has no other edge."""
    endpoints = F.expr("stack(2, node, 1, root, 0) AS (vertex, points)")
    degrees = (
        edges.select(endpoints)
        .groupBy("vertex")
        .agg(F.count("*").alias("all"), F.sum("points").alias("out"))
    )
    return degrees.filter((F.col("out") > 0) & (F.col("all") > 1)).count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, then connect each node's neighbours to their minimum."""

    def join_min_neighbour(df: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = storage.materialize(
            df.groupBy(F.col("node").alias(join_key)).agg(F.min("root").alias("least"))
        )
        return lookup_join(
            df, min_neighbours, [join_key], F.xxhash64("node", "root"), "left"
        )

    redirected = join_min_neighbour(edges, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_min_neighbour(redirected, "node")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots themselves are omitted.

    Input edges must satisfy ``node`` > ``root``. The number of iterations is logarithmic in component size,
    regardless of diameter. The edge count never grows, and each iteration is materialized to shared storage.
    """
    edges = storage.materialize(edges.select("node", "root").distinct())
    while not _has_converged(edges):
        edges = storage.materialize_as_table(_contract_edges(edges))
    return edges
