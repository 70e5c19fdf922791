"""Physical plans: built-in expressions only, no Cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from grantscope.plans import batch

# Jobs that run Spark actions while they are built (iterations, snapshots, model fitting).
EAGER = {
    "collaboration_components", "collaboration_pagerank", "import_project_xml",
    "activity_type_fill", "organisation_alias_candidates",
}
JOBS = sorted(
    n for n in dir(batch)
    if not n.startswith("_") and callable(getattr(batch, n)) and getattr(batch, n).__module__ == batch.__name__
    and n not in EAGER
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation_or_cartesian_product(spark, sf_small, name):
    plan = _plan(getattr(batch, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_flagship_filters_reach_the_scan(spark, sf_small):
    import re

    df = batch.cohort_funding(spark, sf_small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = [set(re.sub(r"#\d+L?", "", cols).split(",")) for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]
    # The project export is read for its join key and framework only.
    assert {"framework_programme", "rcn"} in read
    assert "PushedFilters: [IsNotNull(end_of_participation), IsNotNull(framework), Not(EqualTo(end_of_participation,true))" in plan


def test_bucketed_memberships_are_joined_in_place(spark):
    from pyspark.sql import functions as F

    from grantscope.session import BucketedTables

    # Made-up memberships: 40 projects of 5 organisations each.
    rows = spark.range(200).select((F.col("id") % 40).alias("proj_rcn"), (F.col("id") % 53).alias("part_id"))
    tables = BucketedTables(spark, "plan-test")
    try:
        by_org = tables.write(rows, "part_id", "by-organisation", cluster=True)
        offers = rows.groupBy("part_id").agg(F.min("proj_rcn").alias("first_project"))
        joined = by_org.join(offers.hint("shuffle_hash"), "part_id")
        assert joined.count() == 200
        plan = _plan(joined)
        assert "Bucketed: true" in plan
        # Only the aggregation shuffles; the stored table is read where it lies.
        assert plan.count("Exchange hashpartitioning") == 1
        # One file per bucket: the rows were clustered before the write.
        assert len(by_org.inputFiles()) <= tables.buckets
    finally:
        tables.drop()
