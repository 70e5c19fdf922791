"""Reports on the cohort and investigations of the XML participation rows.

Counts are of participation rows, not of distinct projects, and a group without rows is absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.rules import COORDINATOR, DEFAULT_ANCHORS

_MEMBER = ["framework", "d_uni_acro"]


def cohort_rows(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("d_uni") == "Y")


def count_by_member(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_MEMBER).agg(F.count(F.lit(1)).alias("n"))


def funding_by_member(rows: DataFrame) -> DataFrame:
    """Sum of present amounts per framework and member; null when all are missing."""
    return rows.groupBy(*_MEMBER).agg(F.sum("ec_contr").alias("total_contr"))


def cohort_coordinators(curated: DataFrame) -> DataFrame:
    return count_by_member(cohort_rows(curated).filter(F.col("role") == COORDINATOR))


def cohort_participations(curated: DataFrame) -> DataFrame:
    return count_by_member(cohort_rows(curated))


def cohort_funding(curated: DataFrame) -> DataFrame:
    return funding_by_member(cohort_rows(curated))


def proxy_projects(curated: DataFrame, anchors: Sequence[str] = DEFAULT_ANCHORS) -> DataFrame:
    """Projects in which an anchor member takes part."""
    return curated.filter(F.col("d_uni_acro").isin(list(anchors))).select("proj_rcn").distinct()


def proxy_rows(curated: DataFrame, anchors: Sequence[str] = DEFAULT_ANCHORS) -> DataFrame:
    """Cohort rows of the proxy projects, anchors included (a semi join on proj_rcn)."""
    members = curated.filter(F.col("d_uni_acro").isNotNull())
    return members.join(proxy_projects(curated, anchors), "proj_rcn", "left_semi")


def proxy_participations(curated: DataFrame, anchors: Sequence[str] = DEFAULT_ANCHORS) -> DataFrame:
    return count_by_member(proxy_rows(curated, anchors))


def proxy_funding(curated: DataFrame, anchors: Sequence[str] = DEFAULT_ANCHORS) -> DataFrame:
    return funding_by_member(proxy_rows(curated, anchors))


def cohort_participations_merged(curated: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (project, canonical id) pairs per member: two ids of one institution count once."""
    from grantscope.operators.merging import canonical_ids

    rows = canonical_ids(cohort_rows(curated), aliases)
    pairs = rows.groupBy(*_MEMBER, "proj_rcn", "org_key").agg(F.count(F.lit(1)).alias("_r"))
    return pairs.groupBy(*_MEMBER).agg(F.count(F.lit(1)).alias("n"))


def coordinators_without_singletons(curated: DataFrame) -> DataFrame:
    """Cohort coordinator rows in projects with at least two distinct organisations."""
    sizes = (
        curated.groupBy("proj_rcn", "part_id").agg(F.count(F.lit(1)).alias("_r"))
        .groupBy("proj_rcn").agg(F.count(F.lit(1)).alias("_size"))
        .filter(F.col("_size") >= 2)
    )
    rows = cohort_rows(curated).filter(F.col("role") == COORDINATOR)
    return count_by_member(rows.join(sizes, "proj_rcn", "left_semi"))


# XML investigations


def find_organisations(xml_rows: DataFrame, pattern: str) -> DataFrame:
    """Rows per (id, spelling) whose legal name matches ``pattern`` (case-sensitive, anywhere)."""
    hits = xml_rows.filter(F.col("part_legal_name").rlike(pattern))
    return hits.groupBy("part_rcn", "part_legal_name").agg(F.count(F.lit(1)).alias("n"))


def organisation_participations(xml_rows: DataFrame, org: str) -> DataFrame:
    """``n``: rows whose ``part_rcn`` text equals ``org`` exactly."""
    return xml_rows.agg(F.count_if(F.col("part_rcn") == F.lit(org)).alias("n"))


def consortium_rows(xml_rows: DataFrame, org: str) -> DataFrame:
    """Rows in the organisation's projects, counted once per appearance it makes.

    Written as an aggregate instead of a self join: per project, appearances × project rows.
    """
    per_project = xml_rows.groupBy("rcn").agg(
        (F.count_if(F.col("part_rcn") == F.lit(org)) * F.count(F.lit(1))).alias("_rows")
    )
    return per_project.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n"))


def _rows_of_flagged_projects(xml_rows: DataFrame, flag) -> DataFrame:
    flagged = xml_rows.groupBy("rcn").agg(F.bool_or(flag).alias("_hit")).filter("_hit").select(F.col("rcn").alias("_rcn"))
    return xml_rows.join(flagged, xml_rows["rcn"].eqNullSafe(flagged["_rcn"]), "left_semi")


def unfunded_coordinator_projects(xml_rows: DataFrame) -> DataFrame:
    """All rows of projects in which a coordinator's amount is exactly zero; rcn first."""
    zero = F.coalesce((F.col("part_is_coord") == "Y") & (F.col("part_contr") == 0), F.lit(False))
    rows = _rows_of_flagged_projects(xml_rows, zero)
    return rows.select("rcn", *[c for c in xml_rows.columns if c != "rcn"])


def amounts_beside_missing(xml_rows: DataFrame) -> DataFrame:
    """Rows per amount in projects that have a missing amount; null is one group."""
    rows = _rows_of_flagged_projects(xml_rows, F.col("part_contr").isNull())
    return rows.groupBy("part_contr").agg(F.count(F.lit(1)).alias("n"))


def terminated_partner_amounts(xml_rows: DataFrame) -> DataFrame:
    """Missing contributions by whether the partner left and whether anyone in the project has one.

    Rows are counted per project and kind first; each project then carries a few counts.
    """
    kinds = xml_rows.groupBy("rcn", "source", "part_terminated").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("part_contr").isNull()).alias("n_missing")
    )
    projects = kinds.groupBy("rcn").agg(
        F.sum("n_rows").alias("all_rows"), F.sum("n_missing").alias("all_missing"),
        F.collect_list(F.struct("source", "part_terminated", "n_rows", "n_missing")).alias("kinds"),
    )
    amounts = F.when(F.col("all_missing") == 0, "all").when(F.col("all_missing") == F.col("all_rows"), "none").otherwise("some")
    return (
        projects.select(amounts.alias("amounts"), F.inline("kinds")).groupBy("source", "amounts", "part_terminated")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"))
        .withColumn("missing_share", F.col("n_missing") / F.col("n_rows"))
    )
