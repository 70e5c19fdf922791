"""A stored table that jobs change by key, one published version after another.

Rows live in parts, chosen by a hash of their key.  A change writes the parts it touches to a new
folder, and then one small file that says in which folder each part of the new version is.  That
file appears in one step, so readers see the old version or the new one, never a mixture, and a job
that stops midway leaves the old one in place.  Only one job may change a table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "table_part"


class VersionedTable:
    """The table below ``root`` with the columns ``schema``; a new one is empty.

    Choose ``parts`` so that a change which touches few keys rewrites little; it is fixed once the
    table holds rows.  Earlier versions stay for their readers.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], parts: int = 16):
        self.spark, self.root, self.schema, self.key, self.parts = spark, root.rstrip("/"), schema, list(key), parts

    def _part(self) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(self.parts)).cast("int")

    def _latest(self) -> tuple[int, dict[int, str]]:
        """The number of the current version, and the folder that holds each of its parts."""
        try:
            versions = self.spark.read.schema("version long, folders string").parquet(f"{self.root}/versions")
            latest = versions.orderBy(F.desc("version")).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            latest = None
        return (latest.version, {int(p): f for p, f in json.loads(latest.folders).items()}) if latest else (0, {})

    def _read(self, folders: dict[int, str]) -> DataFrame:
        whole = T.StructType([*self.schema.fields, T.StructField(_PART, T.IntegerType())])
        found = [
            self.spark.read.schema(whole).parquet(f"{self.root}/data/{folder}")
            .where(F.col(_PART).isin([p for p, f in folders.items() if f == folder])).drop(_PART)
            for folder in sorted(set(folders.values()))
        ]
        return reduce(DataFrame.union, found) if found else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The rows of the current version."""
        return self._read(self._latest()[1])

    def change(self, keys: DataFrame, changed: Callable[[DataFrame], DataFrame]) -> None:
        """Publish a version in which the rows of ``keys`` are changed.

        ``changed`` gets the stored rows of all parts that hold any of the keys, and returns what
        takes their place; rows of other keys it must hand on.
        """
        version, folders = self._latest()
        touched = [r[0] for r in keys.select(self._part()).distinct().collect()]
        if not touched:
            return
        rows = changed(self._read({p: folders[p] for p in touched if p in folders}))
        folder = uuid.uuid4().hex
        # One task for each part, or several where a part is large.
        placed = rows.select(*self.schema.names).withColumn(_PART, self._part()).hint("rebalance", _PART)
        placed.write.partitionBy(_PART).parquet(f"{self.root}/data/{folder}")
        listing = json.dumps(folders | dict.fromkeys(touched, folder))
        published = self.spark.range(1).select(F.lit(version + 1).cast("long").alias("version"), F.lit(listing).alias("folders"))
        published.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Remove the stored rows of all ``keys``, and add ``rows``, whose keys must be among them."""
        gone = keys.select(*self.key).distinct()
        self.change(gone, lambda stored: stored.join(gone, self.key, "left_anti").select(*self.schema.names).union(rows.select(*self.schema.names)))
