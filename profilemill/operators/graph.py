"""Distributed connected components and shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from profilemill.operators.frames import union_all
from profilemill.operators.skew import lookup_join
from profilemill.session import materialize


def connected_components(groups: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's ``root`` (minimum node) and ``size``.

    Each row of ``groups`` connects the nodes in its ``members`` array. The edges are rewired until every
    component is a star around its root, using the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and the number
    of iterations grows logarithmically with the longest path.
    """
    star_edges = groups.select(
        explode("members").alias("high"), array_min("members").alias("low")
    )
    edges = materialize(star_edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))

    sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    leaves = lookup_join(edges, sizes, ["low"]).select(
        col("high").alias("node"), col("low").alias("root"), "size"
    )
    return leaves.unionByName(
        sizes.select(col("low").alias("node"), col("low").alias("root"), "size")
    )


def shortest_hop_distances(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` and the smallest ``origin`` at that distance.

    ``sources`` has one row per ``node`` with its ``origin``. A breadth-first search advances one hop per
    iteration until it finds no new nodes. The iterations read only components that contain a source.
    """
    groups = materialize(groups)
    levels = [materialize(sources.select("node", "origin"))]
    components = connected_components(groups)
    source_roots = (
        components.join(levels[0], "node", "left_semi").select("root").distinct()
    )
    reachable = lookup_join(
        components, materialize(source_roots), ["root"], "left_semi"
    ).select("node")
    all_memberships = groups.select(explode("members").alias("node"), "members")
    memberships = materialize(all_memberships.join(reachable, "node", "left_semi"))
    while not levels[-1].isEmpty():
        neighbours = lookup_join(memberships, levels[-1], ["node"]).select(
            explode("members").alias("node"), "origin"
        )
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        visited = union_all(levels[-2:]).select("node")
        frontier = (
            neighbours.groupBy("node")
            .agg(F.min("origin").alias("origin"))
            .join(visited, "node", "left_anti")
        )
        levels.append(materialize(frontier))
    return union_all(
        level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
    )


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high_end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high_end").alias("has_lower"), count("*").alias("degree")
    )
    return degrees.where((col("has_lower") == 1) & (col("degree") > 1)).isEmpty()
