"""Merging batches into stored tables: order, repeats and stops change nothing."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from grantscope.plans import inputs, pipeline
from grantscope.sources.versioned_table import VersionedTable
from tests.comparison import rows_bag


def test_batches_in_any_order(spark, sf_small, scratch):
    projects = inputs.projects(spark, sf_small)
    want = rows_bag(inputs.current_projects(spark, sf_small).collect())
    batches = [projects.where(F.pmod(F.xxhash64("title", "content_update"), F.lit(2)) == i) for i in range(2)]
    for n, order in enumerate(itertools.permutations(batches)):
        for rows in (*order, order[0]):
            table = pipeline.update_current_projects(spark, rows, f"{scratch}/{n}")
        assert rows_bag(table.collect()) == want


def test_a_stop_midway_leaves_the_old_version(spark, scratch):
    rows = spark.createDataFrame([(i, "" if i % 2 else None) for i in range(50)], "k long, v string")
    table = VersionedTable(spark, scratch, rows.schema, ["k"], parts=4)
    assert table.read().count() == 0
    table.replace(rows, rows)
    before = table.read()
    with pytest.raises(Exception, match="stopped here"):
        table.change(rows, lambda stored: stored.withColumn("v", F.when(F.col("k") == 7, F.raise_error(F.lit("stopped here"))).otherwise("x")))
    assert rows_bag(table.read().collect()) == rows_bag(rows.collect())
    table.replace(rows.where("k < 49"), rows.where("k = 3"))
    assert [tuple(r) for r in table.read().orderBy("k").collect()] == [(3, ""), (49, "")]
    # Whoever read the earlier version still can.
    assert before.count() == 50
    table.replace(rows, rows.limit(0))
    assert table.read().count() == 0
