"""Idempotent micro-batch sinks and readers of the tables they build."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; writing the same batch again replaces it."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], root: str):
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``root/name`` for each output.

    The batch is persisted while its outputs are written, so it is computed once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, transform in outputs.items():
                write_batch(transform(batch), f"{root}/{name}", batch_id)
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(table)
