"""Graph algorithms as iterative joins. Every iteration is stored, so a lost executor costs at most one iteration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from touchline.operators.core.relational import skew_aware_join
from touchline.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected edges ``(a, b)``, where the root is the component's smallest node.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): a chain shrinks by half in each iteration, the number of edges never
    grows, and a node's neighbours are only ever aggregated, never collected into a list.
    """
    links = edges.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    with Workspace(edges.sparkSession) as workspace:
        links = workspace.store(links.distinct())
        while not _is_star_forest(links):
            links = workspace.replace(links, _small_star(_large_star(links)))
        return workspace.keep(links)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = skew_aware_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").isEmpty()


def shortest_paths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum ``steps`` between all distinct, connected nodes, given directed edges ``(*keys, start, end)``.

    ``keys`` identify independent graphs. Each iteration doubles the path length covered by extending only the longest
    known paths. Cycles are safe, because traversing one never shortens a path.
    """
    with Workspace(edges.sparkSession) as workspace:
        paths = workspace.store(
            edges.filter("start <> end").distinct().withColumn("steps", lit(1))
        )
        max_steps = 1
        while not (frontier := paths.filter(col("steps") == max_steps)).isEmpty():
            first_leg = frontier.select(*keys, "start", col("end").alias("via"))
            second_leg = paths.withColumnRenamed("start", "via").withColumn(
                "steps", col("steps") + max_steps
            )
            extended = (
                skew_aware_join(first_leg, second_leg, [*keys, "via"], "inner")
                .drop("via")
                .filter("start <> end")
            )
            shortest = (
                paths.unionByName(extended)
                .groupBy(*keys, "start", "end")
                .agg(F.min("steps").alias("steps"))
            )
            paths = workspace.replace(paths, shortest)
            max_steps *= 2
        return workspace.keep(paths)
