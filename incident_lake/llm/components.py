"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, lit

from incident_lake.operators.skew import lookup_join
from incident_lake.sources.scratch import spool


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum id of each edge's ``node`` and its neighbours, avoiding join skew on high-degree nodes."""
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("root"), col("node")).alias("least")
    )
    return lookup_join(edges, min_neighbours, "node", spread_by="root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter((col("roots") > 0) & (col("edges") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the length of the longest path.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "root"
    )
    edges = pairs.select(*endpoints)
    while not _is_star_forest(
        edges := spool(edges.filter(col("node") != col("root")).distinct())
    ):
        neighbours = _with_min_neighbour(edges.union(edges.select("root", "node")))
        large_star = (
            neighbours.filter(col("root") > col("node"))
            .select("root", "least")
            .toDF("node", "root")
        )
        small_star = _with_min_neighbour(spool(large_star))
        edges = small_star.select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
    return edges
