"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from quarterbook.operators.joins import join_dimension
from quarterbook.storage.workspace import discard, materialized


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_dimension(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = join_dimension(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    nodes = edges.select("node", lit(1).alias("parents")).union(
        edges.select("parent", lit(0))
    )
    degrees = nodes.groupBy("node").agg(
        F.sum("parents").alias("parents"), count("*").alias("all")
    )
    return degrees.filter((col("parents") > 0) & (col("all") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's minimum node, and has no row of its own.
    """
    node_cols = edges.columns
    directed = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    current = materialized(directed.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(current):
        previous = current
        intermediate = materialized(_large_star(current))
        current = materialized(_small_star(intermediate))
        discard(previous, intermediate)
    return current.withColumnRenamed("parent", "root")
