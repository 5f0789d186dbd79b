"""Connected components of many independent graphs, from a few edges to billions each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.joins import lookup_join
from cellarbook.workspace import iterate_until


def connected_components(
    edges: DataFrame, by: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Label each node with the minimum node ID in its component, separately for each group.

    Returns ``(*by, node, component)`` for every node except that minimum node, the root. Edges
    are rewired until each node points directly to its root, using the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It never increases the edge count, and in practice converges in a logarithmic
    number of iterations.
    """
    oriented_edges = edges.where(F.col(src) != F.col(dst)).select(
        *by, F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    stars = iterate_until(
        oriented_edges.distinct(),
        step=lambda graph: _small_star(_large_star(graph, by), by),
        done=lambda graph: _is_star_forest(graph, by),
    )
    return stars.select(
        *by, F.col("high").alias("node"), F.col("low").alias("component")
    )


def _lowest_neighbours(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.groupBy(*by, "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _lowest_neighbours(edges, by).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, [*by, "low"], "left")
    return joined.select(*by, "high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _lowest_neighbours(edges, by), [*by, "high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        *by, new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        *by, F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy(*by, "node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
