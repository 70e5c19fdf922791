"""Parquet snapshots: save a parsed table once and reload it for later jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def save_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return it as reloaded from there, columns and types unchanged.

    With ``partition_by`` each value has files of its own, so later reads skip those of others.  The
    files hold these columns too: folder names cannot tell an empty text from a missing one.
    """
    folders = {c: f"{c}_folder" for c in partition_by}
    placed = df.select("*", *[F.col(c).alias(folder) for c, folder in folders.items()])
    placed.write.mode("overwrite").partitionBy(*folders.values()).parquet(path)
    # An empty partitioned table has no files that a schema could be read from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
