"""Shortest paths and connected components.

Both algorithms iterate joins until convergence, with no iteration limit, and checkpoint each iteration
to truncate lineage. High-degree nodes are safe: neighbours are aggregated with ``min``, never collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import skew_aware_join
from haulhouse.session import checkpointed


def shortest_paths(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the minimum ``length`` from each source to each reachable ``node``, breaking ties by fewest ``hops``.

    ``edges_df`` has ``src``, ``dst`` and a positive ``length``; ``sources_df`` has ``source``. Only the
    paths that improved in the last iteration are extended (Bellman-Ford with a frontier).
    """
    min_edges_df = checkpointed(
        edges_df.groupBy(F.col("src").alias("node"), "dst").agg(
            F.min("length").alias("step")
        )
    )
    paths_df = sources_df.selectExpr(
        "source", "source AS node", "0L AS length", "0 AS hops", "true AS improved"
    )
    while True:
        extended_df = skew_aware_join(
            paths_df.filter("improved"), min_edges_df, "node", "inner"
        ).selectExpr(
            "source",
            "dst AS node",
            "length + step AS length",
            "hops + 1 AS hops",
            "improved",
        )
        candidates_df = paths_df.withColumn("improved", F.lit(False)).unionByName(
            extended_df
        )
        best_df = candidates_df.groupBy("source", "node").agg(
            F.min(F.struct("length", "hops", "improved")).alias("best")
        )
        paths_df = checkpointed(best_df.select("source", "node", "best.*"))
        if paths_df.filter("improved").isEmpty():
            return paths_df.filter("hops > 0").drop("improved")


def label_components(edges_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by the component's smallest node.

    ``edges_df`` holds undirected ``src``/``dst`` edges; each ``within`` group is a separate graph.
    Large-star and small-star steps alternate until every component is a star, in O(log^2 n) iterations
    at worst. See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
    """
    endpoints = [
        F.greatest("src", "dst").alias("high"),
        F.least("src", "dst").alias("low"),
    ]
    distinct_edges_df = checkpointed(edges_df.select(*within, *endpoints).distinct())
    current_edges_df = distinct_edges_df.filter("high <> low")
    while True:
        current_edges_df = checkpointed(
            _small_star(_large_star(current_edges_df, within), within)
        )
        if current_edges_df.filter("moved").isEmpty():
            break
    stars_df = current_edges_df.drop("moved").unionByName(
        distinct_edges_df.filter("high = low")
    )
    nodes_df = stars_df.select(
        *within, F.explode(F.array("high", "low")).alias("node"), "low"
    )
    return nodes_df.groupBy(*within, "node").agg(F.min("low").alias("component"))


def connected_components(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Run :func:`label_components` and add each component's ``size``."""
    nodes_df = label_components(edges_df, within)
    sizes_df = nodes_df.groupBy(*within, "component").agg(F.count("*").alias("size"))
    return skew_aware_join(nodes_df, sizes_df, [*within, "component"], null_safe=True)


def _find_min_neighbours(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    return edges_df.groupBy(*within, "high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours_df = _find_min_neighbours(edges_df, within).withColumnRenamed(
        "high", "low"
    )
    return skew_aware_join(
        edges_df, min_neighbours_df, [*within, "low"], null_safe=True
    ).selectExpr(
        *within, "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    rewired_df = skew_aware_join(
        edges_df,
        _find_min_neighbours(edges_df, within),
        [*within, "high"],
        null_safe=True,
    ).selectExpr(
        *within,
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved"
    )
    return rewired_df.groupBy(*within, "high", "low").agg(
        F.bool_or("moved").alias("moved")
    )
