"""Connected components of an edge list, in few rounds also on long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from grantscope.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The components of ``edges(src, dst)``: columns ``node`` and ``component``.

    ``component`` is the smallest node id reachable from ``node``.  The smallest node of each
    component and nodes without an edge to another node are absent, so a left join finds no row
    for exactly those nodes that are their own component.  Edges with a null end are ignored.

    Alternates large-star and small-star steps, which hang every node below ever smaller
    neighbours until each component is one star around its smallest node.  That takes a number of
    rounds that grows with the logarithm of the component's size, not with its diameter.  Minimums
    are combined before each shuffle and no neighbourhood is ever gathered, so a node with very
    many edges stays cheap.  Each round is written to the scratch folder.
    """
    links = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
        .distinct()
    )
    links, state = _written(links)
    while True:
        links, after = _written(_small_star(_large_star(links)))
        if after == state:
            return links
        state = after


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links, and their number and checksum as seen while writing."""
    seen = Observation()
    links = links.observe(
        seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "component")).alias("sum")
    )
    links = stored(links, "components")
    return links, (seen.get["n"], seen.get["sum"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("component", "node")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("node"), F.col("smallest").alias("component"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = links.join(smallest, "node").where("component <> smallest")
    return smallest.union(moved.select("component", "smallest")).toDF("node", "component").distinct()
