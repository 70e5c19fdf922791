"""Audits and validations: repeated coordinators, missing values, orphans and bad amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.parsing import EMPTY_ONLY, EMPTY_OR_NA, clean_text, parse_decimal_comma
from grantscope.operators.relational import any_null
from grantscope.rules import COORDINATOR


def keys_occurring_more_than_once(df: DataFrame, keys: Sequence[str], predicate: Column | None = None) -> DataFrame:
    """``(*keys, n)`` for keys with more than one row, largest ``n`` first."""
    rows = df if predicate is None else df.filter(predicate)
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return counted.orderBy(F.desc("n"), *[F.asc_nulls_last(k) for k in keys])


def multi_coordinator_projects(df: DataFrame, keys: Sequence[str] = ("proj_rcn",), extra: Column | None = None) -> DataFrame:
    """Projects with more than one coordinator row; repeated rows count."""
    predicate = F.col("role") == COORDINATOR
    if extra is not None:
        predicate = predicate & extra
    return keys_occurring_more_than_once(df, list(keys), predicate)


def rows_of_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Every row of ``df`` whose key is in ``keys`` (a semi join; repeats kept)."""
    k = keys.select(*on).distinct()
    return df.join(k, list(on), "left_semi").select(*df.columns)


def missing_amount_breakdown(df: DataFrame, column: str = "ec_contr", by: Sequence[str] = ("framework", "role")) -> DataFrame:
    c = F.col(column)
    return df.groupBy(*by).agg(
        F.count_if(c.isNull()).alias("n_missing"), F.count_if(c.isNotNull()).alias("n_present")
    )


def incomplete_rows(df: DataFrame, ignore: Sequence[str] = ("ec_contr",)) -> DataFrame:
    """Rows with a null in any column outside ``ignore``."""
    return df.filter(any_null([c for c in df.columns if c not in ignore]))


def missing_id_projects(active: DataFrame, column: str = "part_id") -> DataFrame:
    """``n``: distinct projects with a row lacking ``column`` (a null project counts once)."""
    keys = active.filter(F.col(column).isNull()).select("proj_rcn").distinct()
    return keys.agg(F.count(F.lit(1)).alias("n"))


def missing_id_programmes(active: DataFrame, column: str = "part_id") -> DataFrame:
    return active.filter(F.col(column).isNull()).select("programme").distinct()


CATEGORY_SETS = {
    "framework": ["framework"],
    "framework,status": ["framework", "status"],
    "framework,role": ["framework", "role"],
    "activity_type": ["activity_type"],
}


def category_frequencies(df: DataFrame, sets: dict[str, list[str]] = CATEGORY_SETS) -> DataFrame:
    """Several frequency tables from one scan with grouping sets.

    ``grouping`` names the set; ``grouping_id`` tells a real null inside a set apart from a
    column outside it.
    """
    columns = list(dict.fromkeys(c for cols in sets.values() for c in cols))
    grouped = df.groupingSets([[F.col(c) for c in cols] for cols in sets.values()], *columns).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")
    )
    gid_name = {}
    for name, cols in sets.items():
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
        gid_name[gid] = name
    label = F.lit(None).cast("string")
    for gid, name in gid_name.items():
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
    return grouped.select(label.alias("grouping"), *columns, "n")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once over all columns, with their count ``n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def unmatched_rows(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` on the keys ``on`` (an anti join)."""
    return left.join(right.select(*on).distinct(), list(on), "left_anti")


def rcn_collisions(projects: DataFrame) -> DataFrame:
    fw = F.col("framework")
    grouped = projects.groupBy("proj_rcn").agg(
        F.count_if(fw == "FP7").alias("_fp7"), F.count_if(fw == "H2020").alias("_h2020"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return grouped.filter((F.col("_fp7") > 0) & (F.col("_h2020") > 0)).select("proj_rcn", "n_rows")


def invalid_dates(current: DataFrame) -> DataFrame:
    bad = F.col("end_date") < F.col("start_date")
    return current.filter(bad).select("proj_rcn", "framework", "start_date", "end_date")


def contribution_over_budget(current: DataFrame, cleaned_participants: DataFrame) -> DataFrame:
    """Projects whose participants' amounts add up to more than the project's EU maximum."""
    totals = cleaned_participants.groupBy("framework", "proj_rcn").agg(F.sum("ec_contr").alias("total_contr"))
    budget = current.filter(F.col("ec_max_contr").isNotNull()).select("framework", "proj_rcn", "ec_max_contr")
    joined = budget.join(totals, ["framework", "proj_rcn"], "inner")
    return joined.filter(F.col("total_contr") > F.col("ec_max_contr")).select(
        "proj_rcn", "framework", "ec_max_contr", "total_contr"
    )


def _failures(df: DataFrame, table: str, key: str, columns: Sequence[str], null_tokens) -> DataFrame:
    stacked = df.select(
        F.col(key).alias("rcn"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns])).alias("_a"),
    ).select("rcn", "_a.column_name", "_a.raw_text")
    present = clean_text("raw_text", null_tokens).isNotNull()
    return stacked.filter(present & parse_decimal_comma("raw_text", null_tokens).isNull()).select(
        F.lit(table).alias("source_table"), "rcn", "column_name", "raw_text"
    )


def amount_parse_failures(proj_export: DataFrame, org_export: DataFrame) -> DataFrame:
    """Present amount texts of both exports that give no amount: no number, or one too large."""
    p = _failures(proj_export, "proj_export", "rcn", ["total_cost", "ec_max_contribution"], EMPTY_OR_NA)
    o = _failures(org_export, "org_export", "project_rcn", ["ec_contribution"], EMPTY_ONLY)
    return p.unionByName(o)
