"""Bounded samples for fitting models; everything else covers whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(docs: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows of ``docs``, chosen by the hash of ``key``: the same each time.

    Only keys are compared to choose them, so no text moves but that of the chosen rows.  The
    chosen keys are broadcast; ``max_rows`` bounds their size.
    """
    chosen = docs.select(key).distinct().orderBy(F.xxhash64(key), key).limit(max_rows)
    return docs.join(F.broadcast(chosen), key, "left_semi")
