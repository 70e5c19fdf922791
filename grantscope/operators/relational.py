"""Generic relational helpers: tagged unions, null profiles, level tables, per-group first rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[str, DataFrame], tag_column: str = "source") -> DataFrame:
    """Append frames by column name, each row led by the name of its input."""
    tagged = [df.select(F.lit(tag).alias(tag_column), "*") for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, n_null)`` for every column, computed in a single scan."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "n_null")


def any_null(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is null in the row."""
    return F.greatest(*[F.col(c).isNull() for c in columns]) if len(columns) > 1 else F.col(columns[0]).isNull()


def levels_sorted(df: DataFrame, column: str) -> DataFrame:
    """Category levels of ``column``: distinct non-null values, coded 1.. in code-point order.

    The window runs over the distinct values only, so it suits low-cardinality columns.
    """
    values = df.select(F.col(column).alias("level")).filter(F.col("level").isNotNull()).distinct()
    return values.select("level", F.row_number().over(Window.orderBy("level")).alias("code"))


def levels_first_seen(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Category levels in order of first appearance under the ordering ``order_by``."""
    first = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("level"))
        .agg(F.min(F.struct(*order_by)).alias("first_seen"))
    )
    return first.select("level", F.row_number().over(Window.orderBy("first_seen", "level")).alias("code"))


def first_rows_per_group(df: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The ``n`` rows of each group that sort first by ``order``.

    A ``row_number() <= n`` filter is planned with a per-partition group limit before the
    shuffle, so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")
