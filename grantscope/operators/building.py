"""Participation tables: projects joined to their participants, per framework, then appended.

``raw`` joins every exported row.  ``active`` first removes ended participations and FP7
contact duplicates.  ``curated`` keeps rows with an organisation id, repairs city and country,
recodes status and tags cohort members.  Each step is one lazy plan; Spark shuffles once on the
join key ``(framework, proj_rcn)`` and broadcasts the cohort list after checking its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.rules import CITY_COUNTRY, COORDINATOR, DEDUPLICATED_FRAMEWORKS, STATUS_RECODE
from grantscope.schemas import CURATED_COLUMNS, PARTICIPANT_COLUMNS, PARTICIPATION_COLUMNS, PROJECT_COLUMNS
from grantscope.session import broadcast_if_small


def join_participations(projects: DataFrame, participants: DataFrame) -> DataFrame:
    """Every pair of a project row and a participant row with equal framework and proj_rcn.

    Repeated rows on either side multiply; unmatched rows on either side give nothing.
    """
    p = projects.select(*PROJECT_COLUMNS).alias("p")
    o = participants.select("framework", *PARTICIPANT_COLUMNS).alias("o")
    joined = p.join(
        o,
        (F.col("p.framework") == F.col("o.framework")) & (F.col("p.proj_rcn") == F.col("o.proj_rcn")),
        "inner",
    )
    return joined.select(
        *[F.col(f"p.{c}") for c in PROJECT_COLUMNS],
        *[F.col(f"o.{c}") for c in PARTICIPANT_COLUMNS[1:]],
    )


def current_participants(
    participants: DataFrame, dedupe_frameworks: Sequence[str] = DEDUPLICATED_FRAMEWORKS
) -> DataFrame:
    """Participations that have not ended, with contact duplicates of some frameworks removed.

    A null end flag counts as ended.
    """
    return without_contact_duplicates(participants.filter(F.col("end_of_part") == F.lit(False)), dedupe_frameworks)


def without_contact_duplicates(
    participants: DataFrame, dedupe_frameworks: Sequence[str] = DEDUPLICATED_FRAMEWORKS
) -> DataFrame:
    """Rows of ``dedupe_frameworks`` that are equal over the ten participant columns become one.

    Other frameworks keep their repeats.
    """
    dedupe = F.col("framework").isin(list(dedupe_frameworks))
    once = participants.filter(dedupe).dropDuplicates(["framework", *PARTICIPANT_COLUMNS])
    return once.unionByName(participants.filter(~dedupe))


def build_raw(projects: DataFrame, participants: DataFrame) -> DataFrame:
    return join_participations(projects, participants)


def build_active(projects: DataFrame, participants: DataFrame) -> DataFrame:
    return join_participations(projects, current_participants(participants))


def repair_city_country(df: DataFrame, city_country: Mapping[str, str] = CITY_COUNTRY) -> DataFrame:
    """Lower-case ``city``; cities in ``city_country`` set ``country``, even over a given one."""
    city = F.lower(F.col("city"))
    country = F.col("country")
    for name, code in city_country.items():
        country = F.when(city == name, F.lit(code)).otherwise(country)
    return df.withColumns({"city": city, "country": country})


def recode_status(df: DataFrame, mapping: Mapping[str, str] = STATUS_RECODE) -> DataFrame:
    """Replace old status codes; other values and null pass through."""
    status = F.col("status")
    out = status
    for old, new in mapping.items():
        out = F.when(status == old, F.lit(new)).otherwise(out)
    return df.withColumn("status", out)


def cohort_lookup(cohort: DataFrame) -> DataFrame:
    """One ``(part_id, acro)`` per cohort id; copies of a row collapse."""
    return cohort.select("part_id", "acro").distinct()


def tag_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Add ``d_uni_acro`` (the cohort label of the row's id) and the flag ``d_uni`` (Y/N)."""
    lookup = broadcast_if_small(cohort_lookup(cohort)).select(
        F.col("part_id").alias("_cohort_id"), F.col("acro").alias("d_uni_acro")
    )
    tagged = df.join(lookup, df["part_id"] == lookup["_cohort_id"], "left")
    return tagged.select(
        *[F.col(c) for c in PARTICIPATION_COLUMNS],
        F.col("d_uni_acro"),
        F.when(F.col("d_uni_acro").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("d_uni"),
    )


def curate(active: DataFrame, cohort: DataFrame) -> DataFrame:
    """The curated participation table of 25 columns; no entity merge is applied."""
    with_id = active.filter(F.col("part_id").isNotNull())
    return (
        with_id.transform(repair_city_country)
        .transform(recode_status)
        .transform(lambda d: tag_cohort(d, cohort))
        .select(*CURATED_COLUMNS)
    )


def current_project_versions(projects: DataFrame, key: str = "proj_rcn", version: str = "content_update") -> DataFrame:
    """One row per project: the row with the greatest ``version``.

    The maximum is taken over a struct led by the version and followed by every other column,
    so ties between different rows resolve the same way in any batch order, and merging a
    batch twice changes nothing.  Spark pre-aggregates per partition before the shuffle.
    """
    others = [c for c in projects.columns if c not in (key, version)]
    best = projects.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in projects.columns])


def version_history(projects: DataFrame, key: str = "proj_rcn", version: str = "content_update") -> DataFrame:
    """All distinct rows with their time of validity: adds ``valid_to`` and ``is_current``.

    A row is valid from its ``version`` until the project's next later one; the latest are current.
    Different rows of one version share their end, so only distinct times are put in order.
    """
    times = projects.select(key, version).distinct()
    later = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    ends = times.select(key, version, later.alias("valid_to"))
    history = projects.distinct().join(ends, [key, version])
    return history.select(*projects.columns, "valid_to", F.col("valid_to").isNull().alias("is_current"))


def is_coordinator() -> F.Column:
    return F.col("role") == COORDINATOR
