"""Session helpers: the shared scratch folder and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def scratch_root(spark: SparkSession) -> str:
    """The folder for checkpoints, snapshots and stream state, which every executor can reach.

    It is ``spark.checkpoint.dir``, else the checkpoint folder already set on the context.  Only a
    local session without either gets a fresh local folder; on a cluster that is an error, since
    executors could not read each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="grantscope-"))
    return context.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/grantscope/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: it writes below the scratch root."""
    root = scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/grantscope/rdd-checkpoints")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and return the stored rows.

    This cuts the lineage: what follows reads files that survive lost executors and does not
    compute ``df`` again.  The schema is given, so an empty table reads back as an empty table.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that the table is small.

    The check reads at most ``max_rows + 1`` rows.  A table above the bound is returned as is,
    so the join falls back to a shuffle join and adaptive execution decides at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    The frame is persisted while the checkpoint is written, so its lineage is computed once
    rather than once for the count and again for the write.  The returned frame keeps the
    partitioning of ``df`` and starts a fresh lineage, which survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


class BucketedTables:
    """Tables written below the scratch root, bucketed on a join key.

    A bucketed scan reports the same hash partitioning as a shuffle on the key into as many
    partitions as ``spark.sql.shuffle.partitions``, so joins and aggregations on the key read
    the stored table in place and only the other side moves.  A checkpointed frame cannot
    promise that under adaptive execution.  The tables are registered in the session catalog as
    external tables under fresh names; ``drop`` removes the registrations and leaves the files,
    which live in this run's own scratch folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.names: list[str] = []
        self.paths: list[str] = []

    def write(self, df: DataFrame, key: str, label: str, cluster: bool = False) -> DataFrame:
        """Store ``df`` bucketed by ``key``.

        With ``cluster`` the rows are first shuffled into one task per bucket, so each bucket is
        one file; without it ``df`` should already come hash-partitioned on ``key`` (say, from an
        aggregation or join on it), or every task writes a file for every bucket it holds.
        """
        if cluster:
            df = df.repartition(self.buckets, key)
        name = f"grantscope_{uuid.uuid4().hex}"
        path = f"{self.folder}/{label}-{len(self.names)}"
        df.write.bucketBy(self.buckets, key).option("path", path).saveAsTable(name)
        self.names.append(name)
        self.paths.append(path)
        return self.spark.table(name)

    def drop(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.names = []
