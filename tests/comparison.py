"""Order-insensitive comparison of Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "proj_export", "org_export", "project_docs", "cohort_members", "entity_aliases",
    "country_codes", "activity_types", "funding_schemes", "programmes",
    "org_register", "known_aliases", "programme_successors",
]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normal(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", Decimal(v).normalize())
    if isinstance(v, (dt.date, dt.datetime)):
        return v
    return v


def rows_bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str) -> None:
    got = spark_df.collect()
    want = con.execute(sql).fetchall()
    names = [d[0] for d in con.execute(sql).description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    g, w = rows_bag(got), rows_bag(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark {extra}; only in reference {missing}")
