"""Analyses over the participation tables: rates, growth, shares, rankings and estimates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.parsing import trimmed
from grantscope.rules import COMPARABLE_FP7, COMPARABLE_H2020, COORDINATOR

# Sums of amounts, also where a sum is added up again.
TOTAL_TYPE = "decimal(28,2)"


def organisation_rates(raw: DataFrame) -> DataFrame:
    """Coordination and withdrawal rates per organisation id, repeats included."""
    rows = raw.filter(F.col("part_id").isNotNull())
    counts = rows.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("role") == COORDINATOR).alias("n_coordinator"),
        F.count_if(F.coalesce(F.col("end_of_part"), F.lit(False))).alias("n_ended"),
    )
    return counts.withColumns({
        "coordination_rate": F.col("n_coordinator").cast("double") / F.col("n_rows"),
        "withdrawal_rate": F.col("n_ended").cast("double") / F.col("n_rows"),
    })


def growth_by_country(curated: DataFrame) -> DataFrame:
    """FP7 and H2020 totals per country and the growth ratio between them."""
    fw = F.col("framework")
    totals = curated.groupBy("country").agg(
        F.sum(F.when(fw == "FP7", F.col("ec_contr"))).alias("fp7_contr"),
        F.sum(F.when(fw == "H2020", F.col("ec_contr"))).alias("h2020_contr"),
    )
    fp7 = F.col("fp7_contr").cast("double")
    growth = F.when(fp7 != 0, F.col("h2020_contr").cast("double") / fp7 - 1)
    return totals.withColumn("growth", growth)


def _distinct_projects(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct projects per key, as two aggregations so each shuffle is pre-combined."""
    per_project = rows.groupBy(*keys, "proj_rcn").agg(F.sum("ec_contr").alias("_contr"))
    return per_project.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_projects"), F.sum("_contr").cast(TOTAL_TYPE).alias("total_contr")
    )


def country_core_universities(curated: DataFrame, share: float = 0.8, activity: str = "HES") -> DataFrame:
    """Per country, the universities that together reach ``share`` of its project count.

    The window runs over one row per (country, organisation), after aggregation.
    """
    rows = curated.filter((F.col("activity_type") == activity) & F.col("country").isNotNull())
    counts = _distinct_projects(rows, ["country", "part_id"]).select("country", "part_id", "n_projects")
    order = Window.partitionBy("country").orderBy(F.desc("n_projects"), F.asc("part_id"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("country")
    ranked = counts.select(
        "country", "part_id", "n_projects",
        F.row_number().over(order).alias("rank"),
        F.sum("n_projects").over(running).alias("_cum"),
        F.sum("n_projects").over(whole).alias("_total"),
    )
    previous = F.col("_cum") - F.col("n_projects")
    keep = (previous.cast("double") / F.col("_total")) < F.lit(share)
    return ranked.filter(keep).select(
        "country", "part_id", "n_projects", "rank",
        (F.col("_cum").cast("double") / F.col("_total")).alias("cum_share"),
    )


def peer_comparison(cohort_funding: DataFrame) -> DataFrame:
    """Each member's total against the average total of its framework (tiny window)."""
    w = Window.partitionBy("framework")
    avg = F.avg("total_contr").over(w).cast("double")
    return cohort_funding.select(
        "framework", "d_uni_acro", "total_contr", avg.alias("peer_avg"),
    ).withColumn(
        "ratio_to_peers",
        F.when(F.col("peer_avg") != 0, F.col("total_contr").cast("double") / F.col("peer_avg")),
    )


def programme_codes() -> Column:
    """The different codes of a ';'-separated programme list."""
    return F.array_distinct(F.filter(F.transform(F.split("programme", ";"), trimmed), lambda p: p != ""))


def programme_growth(curated: DataFrame, successors: DataFrame) -> DataFrame:
    """Funding of each FP7 programme code, and of the H2020 programmes that succeed it.

    ``successors(fp7_code, h2020_code)`` is many-to-many: an H2020 row counts once for an FP7 code,
    however many of its codes succeed that one, and in full for each FP7 code.  Funding is added up
    per programme list first, so only the few different lists are split and joined.
    """
    lists = curated.groupBy("framework", "programme").agg(F.sum("ec_contr").alias("contr"))
    codes = lists.select("framework", "programme", "contr", F.explode(programme_codes()).alias("code"))
    fp7 = codes.where("framework = 'FP7'").groupBy(F.col("code").alias("programme_code")).agg(F.sum("contr").alias("fp7_contr"))
    succeeding = (
        codes.where("framework = 'H2020'").join(successors, F.col("code") == F.col("h2020_code"))
        .select("fp7_code", "programme", "contr").distinct()
        .groupBy(F.col("fp7_code").alias("programme_code")).agg(F.sum("contr").alias("h2020_contr"))
    )
    amounts = [F.col(c).cast(TOTAL_TYPE).alias(c) for c in ("fp7_contr", "h2020_contr")]
    ratio = F.col("h2020_contr").cast("double") / F.col("fp7_contr").cast("double") - 1
    return fp7.join(succeeding, "programme_code", "left").select("programme_code", *amounts).withColumn(
        "growth", F.when(F.col("fp7_contr") != 0, ratio)
    )


def comparable_rows(
    curated: DataFrame, fp7_codes: Sequence[str] = COMPARABLE_FP7, h2020_prefixes: Sequence[str] = COMPARABLE_H2020
) -> DataFrame:
    """Rows in programmes that both frameworks have in common; each row stays whole and single."""
    begins = lambda code: reduce(Column.__or__, [code.startswith(prefix) for prefix in h2020_prefixes])
    comparable = F.when(
        F.col("framework") == "FP7", F.exists(programme_codes(), lambda code: code.isin(list(fp7_codes)))
    ).when(F.col("framework") == "H2020", F.exists(programme_codes(), begins))
    return curated.filter(comparable)


def country_success(curated: DataFrame) -> DataFrame:
    """Projects, and coordinated ones, per university that belongs to the country's core."""
    core = country_core_universities(curated).groupBy("country").agg(F.count(F.lit(1)).alias("n_universities"))
    projects = curated.groupBy("country", "proj_rcn").agg(F.max((F.col("role") == COORDINATOR).cast("long")).alias("led"))
    counts = projects.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_projects"), F.coalesce(F.sum("led"), F.lit(0)).alias("n_coordinated")
    )
    return core.join(counts, "country").select(
        "country", "n_universities", "n_projects", "n_coordinated",
        (F.col("n_projects") / F.col("n_universities")).alias("projects_per_university"),
        (F.col("n_coordinated") / F.col("n_universities")).alias("coordinated_per_university"),
    )


def annual_funding(curated: DataFrame) -> DataFrame:
    """Funding per calendar year, country and cohort member, spread over each project's days.

    Projects without a usable running time belong to the year null with their whole contribution.
    Amounts are added up per project first, so each project is spread over its years once.
    """
    groups = ["country", "d_uni_acro", "proj_rcn"]
    per_project = curated.groupBy(*groups, "start_date", "end_date").agg(F.sum("ec_contr").cast("double").alias("contr"))
    runs = F.col("start_date") <= F.col("end_date")
    years = F.when(runs, F.sequence(F.year("start_date"), F.year("end_date"))).otherwise(F.array(F.lit(None).cast("int")))
    first = F.greatest("start_date", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("end_date", F.make_date("year", F.lit(12), F.lit(31)))
    days = F.date_diff("end_date", "start_date") + 1
    share = F.when(F.col("year").isNull(), F.col("contr")).otherwise(F.col("contr") * (F.date_diff(last, first) + 1) / days)
    spread = per_project.withColumn("year", F.explode(F.coalesce(years, F.array(F.lit(None).cast("int")))))
    return (
        spread.withColumn("share", share).groupBy("year", *groups).agg(F.sum("share").alias("share"))
        .groupBy("year", "country", "d_uni_acro").agg(F.sum("share").alias("contr"), F.count(F.lit(1)).alias("n_projects"))
    )


def member_networks(curated: DataFrame) -> DataFrame:
    """Where each cohort member's project partners are: organisations and shared projects per city.

    Partners are all rows of the member's projects but those of its own label.  Each project carries
    the short set of its members, so its rows are never paired with each other.
    """
    rows = curated.select("proj_rcn", "part_id", "d_uni_acro", "country", "city").distinct()
    members = (
        rows.where("d_uni_acro IS NOT NULL").groupBy("proj_rcn")
        .agg(F.collect_set("d_uni_acro").alias("members"))
    )
    partners = rows.withColumnRenamed("d_uni_acro", "own").join(members, "proj_rcn").select(
        F.explode(F.filter("members", lambda m: ~m.eqNullSafe(F.col("own")))).alias("d_uni_acro"), "country", "city", "part_id", "proj_rcn"
    )
    return partners.groupBy("d_uni_acro", "country", "city").agg(
        F.count_distinct("part_id").alias("n_orgs"), F.count_distinct("proj_rcn").alias("n_projects")
    )


def programme_participations(curated: DataFrame) -> DataFrame:
    """Rows and funding per single programme code of ';'-separated lists."""
    exploded = curated.filter(F.col("programme").isNotNull()).select(
        "framework", F.explode(programme_codes()).alias("programme_code"), "ec_contr"
    )
    return exploded.groupBy("framework", "programme_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ec_contr").alias("total_contr")
    )


def funding_by_country(curated: DataFrame) -> DataFrame:
    """Rows, distinct organisations and funding per framework and country."""
    per_org = curated.groupBy("framework", "country", "part_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ec_contr").alias("_c")
    )
    return per_org.groupBy("framework", "country").agg(
        F.sum("_n").alias("n"), F.count("part_id").alias("n_orgs"), F.sum("_c").cast(TOTAL_TYPE).alias("total_contr")
    )


def top_organisations(curated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` organisations in the most distinct projects; a top-k, planned as a sorted limit."""
    per_org = _distinct_projects(curated, ["part_id"])
    top = per_org.orderBy(F.desc("n_projects"), F.asc("part_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_projects"), F.asc("part_id")))
    return top.select(rank.alias("rank"), "part_id", "n_projects", "total_contr")


def coordinator_top_earner(curated: DataFrame) -> DataFrame:
    """Whether a project's best-paid coordinator receives its largest contribution."""
    coord = F.col("role") == COORDINATOR
    per_project = curated.groupBy("proj_rcn").agg(
        F.min("framework").alias("framework"),
        F.max(F.when(coord, F.col("ec_contr"))).alias("coord_contr"),
        F.max("ec_contr").alias("max_contr"),
    )
    return per_project.filter(F.col("coord_contr").isNotNull()).withColumn(
        "coordinator_is_top", F.col("coord_contr") == F.col("max_contr")
    )


# Estimates that stay cheap at any scale: one sketch or quantile summary per group.

SKETCH_LG_K = 14


def approx_distinct_orgs_by_country(curated: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct organisations per country from theta sketches merged across partitions.

    A sketch keeps up to ``2 ** lg_k`` hashes, so smaller groups are counted exactly; above that,
    ``lg_k = 14`` gives a relative standard error of about 0.8%.
    """
    est = curated.groupBy("country").agg(F.theta_sketch_agg("part_id", lg_k).alias("_s"))
    return est.select("country", F.theta_sketch_estimate("_s").cast("double").alias("n_orgs_est"))


def approx_contribution_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per framework and role.

    ``accuracy`` bounds the rank error at ``n / accuracy``; small groups are exact.
    """
    rows = curated.filter(F.col("ec_contr").isNotNull())
    q = rows.groupBy("framework", "role").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("ec_contr", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "framework", "role", "n_values",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def coordinator_share_by_country(curated: DataFrame) -> DataFrame:
    """How often a country's participants lead their project, per framework."""
    leads = F.count_if(F.col("role") == COORDINATOR)
    return curated.groupBy("framework", "country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        leads.alias("n_coordinator"),
        (leads / F.count(F.lit(1))).alias("coordinator_share"),
    )


def university_growth(curated: DataFrame) -> DataFrame:
    """Funding of each university in both frameworks and its growth from FP7 to H2020.

    An organisation is a university if any of its rows says so; all its rows then count.  One
    aggregation per organisation decides and sums at once, so no row is joined back.
    """
    is_university = (F.col("activity_type") == "HES") | (F.col("d_uni") == "Y")
    funding = lambda fw: F.sum(F.when(F.col("framework") == fw, F.col("ec_contr"))).cast(TOTAL_TYPE)
    sums = curated.where("part_id IS NOT NULL").groupBy("part_id").agg(
        F.max("d_uni_acro").alias("d_uni_acro"),
        funding("FP7").alias("fp7_contr"),
        funding("H2020").alias("h2020_contr"),
        F.bool_or(F.coalesce(is_university, F.lit(False))).alias("_university"),
    )
    before, after = F.col("fp7_contr").cast("double"), F.col("h2020_contr").cast("double")
    return sums.where("_university").drop("_university").withColumn("growth", F.when(before != 0, after / before - 1))
