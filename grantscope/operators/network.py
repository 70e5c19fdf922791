"""The collaboration network: organisations linked by the projects they share.

The edge list is the one output that needs pairs of organisations.  Components and PageRank
never build it: they iterate over the bipartite membership table (project, organisation), so
every iteration is two joins and two aggregations linear in the number of memberships, and a
project with many organisations costs its size, not its size squared.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import components
from grantscope.session import BucketedTables, reliable_checkpoint, stored

log = logging.getLogger(__name__)


def memberships(curated: DataFrame) -> DataFrame:
    """Distinct ``(proj_rcn, part_id)`` pairs of organisations with an id."""
    return curated.filter(F.col("part_id").isNotNull()).select("proj_rcn", "part_id").distinct()


def vertices(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("part_id").isNotNull()).select("part_id").distinct()


def linked_memberships(m: DataFrame) -> DataFrame:
    """Of the memberships ``m``, those of projects with at least two organisations, with the
    project size ``_k``.

    Only these carry edges; an organisation that appears in none of them is isolated.
    """
    sizes = m.groupBy("proj_rcn").agg(F.count(F.lit(1)).alias("_k"))
    return m.join(sizes.filter(F.col("_k") > 1), "proj_rcn").select("part_id", "proj_rcn", "_k")


def collaboration_edges(curated: DataFrame) -> DataFrame:
    """Undirected weighted edges ``(org_a < org_b, n_projects)`` between organisations."""
    m = memberships(curated)
    a = m.select("proj_rcn", F.col("part_id").alias("org_a"))
    b = m.select("proj_rcn", F.col("part_id").alias("org_b"))
    pairs = a.join(b, "proj_rcn").filter(F.col("org_a") < F.col("org_b"))
    return pairs.groupBy("org_a", "org_b").agg(F.count(F.lit(1)).alias("n_projects"))


class _StoredMemberships:
    """Memberships stored for iteration on ``key``: bucketed rows plus the rows of hot keys.

    A bucketed scan is never split at run time, so a key holding many times one bucket's even
    share (all rows / buckets) would turn its bucket into a straggler task.  As in Spark's own
    skew-join rule, a key is hot when it holds more than ``skewedPartitionFactor`` times that
    share (the session's ``spark.sql.adaptive.skewJoin.skewedPartitionFactor`` unless
    ``factor`` is given).  At most ``buckets / factor`` keys can be that large, so their ids
    form a table of bounded size that is broadcast; their rows are stored apart, spread over
    tasks by the other key, and meet the values of the hot keys through a broadcast of that
    bounded size.
    """

    def __init__(
        self, tables: BucketedTables, rows: DataFrame, total: int, key: str, other: str, label: str,
        factor: float | None = None,
    ):
        self.key, self.other = key, other
        if factor is None:
            factor = float(tables.spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "5"))
        limit = max(1, int(factor * total / tables.buckets))
        # At most total / limit keys pass the filter, so collecting them is bounded.
        hot = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > limit).select(key).collect()
        if not hot:
            self.hot_ids = self.hot = None
            self.cold = tables.write(rows.select(key, other), key, label, cluster=True)
            return
        self.hot_ids = tables.spark.createDataFrame([(r[0],) for r in hot], rows.select(key).schema)
        split = rows.select(key, other).join(F.broadcast(self.hot_ids.withColumn("_hot", F.lit(True))), key, "left")
        self.cold = tables.write(split.filter(F.col("_hot").isNull()).drop("_hot"), key, label, cluster=True)
        self.hot = reliable_checkpoint(split.filter(F.col("_hot")).drop("_hot").repartition(tables.buckets, other))

    def gather(self, values: DataFrame, value: str) -> DataFrame:
        """``(other, value)`` for every membership, ``values`` holding one row per ``key``."""
        out = self.cold.join(values.hint("shuffle_hash"), self.key).select(self.other, value)
        if self.hot is not None:
            hot_values = F.broadcast(values.join(F.broadcast(self.hot_ids), self.key))
            out = out.unionByName(self.hot.join(hot_values, self.key).select(self.other, value))
        return out


def connected_components(curated: DataFrame) -> DataFrame:
    """Label each organisation with the smallest id reachable from it, and the component size.

    Every organisation of a project is linked to the project's smallest id, which connects them
    without building pairs; the search then takes few rounds, also along chains of projects.
    Organisations that share no project with another are components of size 1.
    """
    m = stored(memberships(curated), "memberships")
    first = m.groupBy("proj_rcn").agg(F.min("part_id").alias("dst"))
    found = components.connected_components(m.join(first, "proj_rcn").select(F.col("part_id").alias("src"), "dst"))
    labelled = vertices(m).join(found.withColumnRenamed("node", "part_id"), "part_id", "left").select(
        "part_id", F.coalesce("component", "part_id").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("part_id", "component", "component_size")


def weighted_pagerank(
    curated: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_iterations: int | None = None
) -> DataFrame:
    """PageRank with edge weight = shared projects, computed without materialising edges.

    With ``x(v) = rank(v) / W(v)``, where ``W(v)`` is the total edge weight of ``v``, the ranks of
    linked organisations solve ``W(v) x(v) - damping * A x(v) = q``.  ``A`` is symmetric, so conjugate
    gradients, scaled by ``W``, need far fewer steps than repeated ranking.  ``q`` is the rank of an
    organisation without edges, which follows from their number alone.

    A step needs one product with ``A``: ``A p(v) = T(v) - k(v) p(v)``, where ``T(v)`` adds up, over the
    ``k(v)`` shared projects of ``v``, the sum of ``p`` over each project.  The memberships are stored
    twice, bucketed by organisation and by project, and every step's values are stored bucketed by
    organisation; so only partial sums move, and a lost executor costs at most one step.

    The result is within the relative ``tolerance`` of the solution: what is left of the equations is
    compared with ``q`` everywhere, and no rank is off by a larger share than that.  Reaching
    ``max_iterations``, if given, before that is an error.
    """
    spark = curated.sparkSession
    tables = BucketedTables(spark, "pagerank")
    try:
        # The curated table is built once; vertices and links derive from its memberships.
        m = reliable_checkpoint(memberships(curated))
        linked = reliable_checkpoint(linked_memberships(m))
        by_org = _StoredMemberships(tables, linked, linked.count(), "part_id", "proj_rcn", "by-organisation")
        by_project = _StoredMemberships(tables, linked, linked.count(), "proj_rcn", "part_id", "by-project")
        weights = tables.write(
            linked.groupBy("part_id").agg(F.sum(F.col("_k") - 1).cast("double").alias("w"), F.count(F.lit(1)).alias("k")),
            "part_id", "weights",
        )
        n = vertices(m).count()
        n_linked, total, inverse = weights.agg(
            F.count(F.lit(1)), F.coalesce(F.sum("w"), F.lit(0.0)), F.coalesce(F.sum(1 / F.col("w")), F.lit(0.0))
        ).first()
        n_isolated = n - n_linked
        q = (1 - damping) / (n - damping * n_isolated) if n else 0.0
        # Start from ranks in proportion to W, for which A x is known.
        share = (1 - q * n_isolated) / total if n_linked else 0.0
        left = F.lit(q) - (1 - damping) * share * F.col("w")
        state = weights.select("part_id", "w", "k", F.lit(share).alias("x"), left.alias("left"), (left / F.col("w")).alias("p"))
        size = state.agg(F.coalesce(F.sum(F.col("left") ** 2 / F.col("w")), F.lit(0.0))).first()[0]
        for step in count(1):
            # Only where the weighted mean is small enough can the largest be.
            if size <= (tolerance * q) ** 2 * inverse:
                largest = state.agg(F.max(F.abs("left"))).first()[0] or 0.0
                log.info("pagerank after %d steps: largest remainder %s", step - 1, largest)
                if largest <= tolerance * q:
                    break
            if max_iterations is not None and step > max_iterations:
                raise RuntimeError(f"ranks are not within {tolerance} after {max_iterations} iterations")
            # The membership tables grow with the data and are never broadcast; their joins hash
            # the vertex-sized side within each co-located partition.
            sums = by_org.gather(state.select("part_id", "p"), "p").groupBy("proj_rcn").agg(F.sum("p").alias("s"))
            t = by_project.gather(sums, "s").groupBy("part_id").agg(F.sum("s").alias("t"))
            product = F.col("w") * F.col("p") - damping * (F.col("t") - F.col("k") * F.col("p"))
            written = tables.write(
                t.join(state.hint("shuffle_hash"), "part_id").select("part_id", "w", "k", "x", "left", "p", product.alias("ap")),
                "part_id", f"step-{step}",
            )
            # ``size`` is added up anew in each step, or its rounding errors would outlast it.
            along, across, own, size = written.agg(
                F.sum(F.col("p") * F.col("ap")), F.sum(F.col("left") * F.col("ap") / F.col("w")),
                F.sum(F.col("ap") ** 2 / F.col("w")), F.sum(F.col("left") ** 2 / F.col("w")),
            ).first()
            stride = size / along
            shrunk = max(0.0, size - 2 * stride * across + stride**2 * own)
            left = F.col("left") - stride * F.col("ap")
            state = written.select(
                "part_id", "w", "k", (F.col("x") + stride * F.col("p")).alias("x"), left.alias("left"),
                (left / F.col("w") + shrunk / size * F.col("p")).alias("p"),
            )
            size = shrunk
        ranks = stored(state.select("part_id", (F.col("w") * F.col("x")).alias("rank")), "pagerank")
    finally:
        tables.drop()
    # All ranks add up to 1.
    known = ranks.agg(F.sum("rank")).first()[0] or 1.0
    scaled = ranks.select("part_id", (F.col("rank") * ((1 - q * n_isolated) / known)).alias("rank"))
    isolated = vertices(m).join(ranks, "part_id", "left_anti").select("part_id", F.lit(q).alias("rank"))
    return scaled.unionByName(isolated)
