"""Connected components of a graph of any size and shape.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). A chain of n nodes takes about log n iterations, and a
node's neighbours are only ever aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import Materializer, materialize


def find_connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the smallest node in the component.

    Root nodes get no row of their own. Intermediate results are written by `materializer`.
    """
    links = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    links = materializer(links.distinct())
    while not _has_converged(links):
        links = materializer(_large_star(links))
        links = materializer(_small_star(links))
    return links


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has no other link."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    return lookup_join(links, min_roots, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relink_exprs = "if(root = smallest, node, root) AS node", "smallest AS root"
    return (
        lookup_join(links, _min_root_per_node(links), "node")
        .selectExpr(*relink_exprs)
        .distinct()
    )
