"""Partnerships over time: consortia that carry on in the next framework, and partners to come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantscope.operators.network import collaboration_edges
from grantscope.session import broadcast_if_small, stored


def continued_consortia(curated: DataFrame, before: str = "FP7", after: str = "H2020") -> DataFrame:
    """Pairs of projects, one of each framework, run by largely the same organisations.

    A pair shares at least two organisations and half of all that are in either project.  Returns
    ``before_rcn``, ``after_rcn``, ``n_shared``, ``similarity`` and ``same_coordinator`` (one
    organisation coordinates both).

    Two such consortia of s and t organisations share at least (s + t) / 3 of them.  So, with all
    organisations in one order, they meet within the first ones of each, and only projects that do
    are compared.  Organisations that would pair up the fewest projects come first, which keeps
    those found in very many projects out of the search wherever others decide.

    A project brings all its organisations to the places where it may meet others, and pairs are
    compared right there.  So only pairs that are found move on, not all that were compared.
    """
    rows = curated.where("part_id IS NOT NULL AND proj_rcn IS NOT NULL").where(F.col("framework").isin(before, after))
    coordinates = F.coalesce(F.max(F.col("role") == "coordinator"), F.lit(False))
    members = rows.groupBy("framework", "proj_rcn", "part_id").agg(coordinates.alias("coordinates"))
    members = stored(members, "consortium-members")

    count_in = lambda framework: F.count_if(F.col("framework") == framework)
    pairings = members.groupBy("part_id").agg((count_in(before) * count_in(after)).alias("pairings"))
    consortia = stored(
        members.join(broadcast_if_small(pairings), "part_id")
        .groupBy("framework", "proj_rcn")
        .agg(F.sort_array(F.collect_list(F.struct("pairings", "part_id", "coordinates"))).alias("members"))
        .where(F.size("members") > 1),
        "consortia",
    )
    # The first members, each with the number of those after it; who is in one framework only meets nobody.
    first = F.expr("""filter(
        transform(
            slice(members, 1, int(size(members) - greatest(2, ceil(size(members) / 2)) + 1)),
            (m, i) -> struct(m.part_id, m.pairings, size(members) - i - 1 AS left)
        ),
        m -> m.pairings > 0
    )""")
    side = lambda framework, name: (
        consortia.where(F.col("framework") == framework)
        .select(
            F.col("proj_rcn").alias(f"{name}_rcn"), F.col("members.part_id").alias(name),
            F.expr("filter(members, m -> m.coordinates).part_id").alias(f"{name}_leads"), F.explode(first).alias("first"),
        )
        .select(f"{name}_rcn", name, f"{name}_leads", "first.part_id", F.col("first.left").alias(f"{name}_left"))
    )
    sizes = F.size("before") + F.size("after")
    return (
        side(before, "before").join(side(after, "after"), "part_id")
        # From the first shared organisation on, enough others must be left on both sides.
        .where(3 * (1 + F.least("before_left", "after_left")) >= sizes)
        .select(
            "before_rcn", "after_rcn", sizes.alias("sizes"),
            F.size(F.array_intersect("before", "after")).cast("long").alias("n_shared"),
            F.arrays_overlap("before_leads", "after_leads").alias("same_coordinator"),
        )
        .where("n_shared >= 2 AND 3 * n_shared >= sizes")
        .distinct()
        .select(
            "before_rcn", "after_rcn", "n_shared",
            (F.col("n_shared") / (F.col("sizes") - F.col("n_shared"))).alias("similarity"), "same_coordinator",
        )
    )


def partner_suggestions(curated: DataFrame, top: int = 10) -> DataFrame:
    """For each cohort member, the organisations it never worked with that share most partners with it.

    A member may have several organisation ids; its partners are all others that share a project
    with any of them.  Returns ``d_uni_acro``, ``rank`` (1 to ``top``; ties go to the smaller id),
    ``part_id`` and ``n_common``, the number of the member's partners that worked with it.

    Every organisation carries the list of members it belongs to or works with, which is no longer
    than the cohort.  Each edge of the network then suggests either end to the members that only the
    other end works with, so members are never paired with organisations that they know.
    """
    edges = stored(collaboration_edges(curated).select("org_a", "org_b"), "collaboration-pairs")
    own = curated.where("d_uni_acro IS NOT NULL AND part_id IS NOT NULL").select("part_id", "d_uni_acro").distinct()
    own = broadcast_if_small(own)
    met = lambda org, other: edges.join(own, edges[org] == own["part_id"]).select(F.col(other).alias("part_id"), "d_uni_acro")
    known = (
        met("org_a", "org_b").union(met("org_b", "org_a")).withColumn("belongs", F.lit(False))
        .union(own.withColumn("belongs", F.lit(True)))
        .groupBy("part_id", "d_uni_acro").agg(F.max("belongs").alias("belongs"))
        .groupBy("part_id").agg(
            F.collect_list("d_uni_acro").alias("knows"),
            F.collect_list(F.when(~F.col("belongs"), F.col("d_uni_acro"))).alias("partner_of"),
        )
    )
    known = broadcast_if_small(stored(known, "known-members"))
    end = lambda org: known.select(
        F.col("part_id").alias(org), F.col("knows").alias(f"{org}_knows"), F.col("partner_of").alias(f"{org}_partner_of")
    )
    none = F.array().cast("array<string>")
    suggested = lambda org, partner: F.transform(
        F.array_except(F.coalesce(f"{partner}_partner_of", none), F.coalesce(f"{org}_knows", none)),
        lambda member: F.struct(member.alias("d_uni_acro"), F.col(org).alias("part_id")),
    )
    common = (
        edges.join(end("org_a"), "org_a", "left").join(end("org_b"), "org_b", "left")
        .select(F.inline(F.concat(suggested("org_a", "org_b"), suggested("org_b", "org_a"))))
        .groupBy("d_uni_acro", "part_id").agg(F.count("*").alias("n_common"))
    )
    best = Window.partitionBy("d_uni_acro").orderBy(F.desc("n_common"), "part_id")
    return (
        common.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("d_uni_acro", "rank", "part_id", "n_common")
    )
