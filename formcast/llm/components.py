"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from formcast.llm.joins import salted_join
from formcast.session import materialize_scratch_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, labelling each component by its smallest node.

    The smallest node itself gets no row. The number of iterations grows with the logarithm of a component's size,
    not with its diameter, and no step collects all of a node's neighbours in one task.
    """
    larger = greatest(*pairs_df.columns)
    smaller = least(*pairs_df.columns)
    edges = materialize_scratch_table(
        pairs_df.filter(larger > smaller)
        .select(larger.alias("node"), smaller.alias("lower"))
        .distinct()
    )
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = materialize_scratch_table(next(steps)(edges).distinct())
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined_df = salted_join(edges, _min_neighbours(edges), ["node"], "lower")
    return joined_df.select(source_node.alias("node"), col("lowest").alias("lower"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    joined_df = salted_join(
        edges, _min_neighbours(edges).toDF("lower", "lowest"), ["lower"], "node", "left"
    )
    return joined_df.select("node", coalesce("lowest", "lower").alias("lower"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf (one outgoing edge, none incoming) or a root (only incoming edges)."""
    endpoints_df = edges.select("node", lit(True).alias("points")).union(
        edges.select("lower", lit(False))
    )
    role_count = count_if("points") + F.max((~col("points")).cast("long"))
    return (
        endpoints_df.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .count()
        == 0
    )
