"""Connected components computed with iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from starloom.operators.joins import skew_join
from starloom.storage.scratch import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an undirected two-column edge list. Root nodes have no output row of their own.
    Uses the large-star and small-star steps of Kiveris et al. (Connected Components in MapReduce and Beyond, 2014),
    which shorten paths geometrically and never collect all of a node's neighbours in one place.
    """
    pairs = links.toDF("a", "b").filter("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_forest_of_stars(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = skew_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return degrees.filter("is_leaf = 1 AND edges > 1").isEmpty()
