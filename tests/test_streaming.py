"""Streams resume after a stop and replay a failed batch without losing or repeating rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from grantscope.plans import batch, inputs
from grantscope.plans.streams import ALERT_SCHEMA, DAILY_SCHEMA, project_version_schema, xml_row_schema
from grantscope.sources.tables import read_table
from grantscope.streaming import jobs
from grantscope.streaming.sources import stream_parquet
from tests.comparison import rows_bag


def _land(df, folder, parts, only=None):
    """Write ``df`` as ``parts`` files into a landing folder, one write per part."""
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts) if only is None else only:
        keyed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _forget_last_commit(checkpoint):
    """Make the last batch look unfinished, as after a failure between sink write and commit."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(start, source_dir, spark, table, checkpoint, **kw):
    src = stream_parquet(spark, source_dir, max_files_per_trigger=1)
    jobs.run_to_end(start(src, *kw.get("extra", ()), table, checkpoint))


CASES = {
    "participants": ("org_export", jobs.start_participant_intake, lambda s, t, d: jobs.read_participants_table(s, t), batch.load_participants),
    "upserts": ("proj_export", jobs.start_project_upserts, lambda s, t, d: jobs.read_current_projects(s, t, project_version_schema(s, d)), batch.current_projects),
    "alerts": ("org_export", jobs.start_coordinator_alerts, lambda s, t, d: jobs.read_coordinator_alerts(s, t, ALERT_SCHEMA), None),
    "daily": ("proj_export", jobs.start_daily_update_counts, lambda s, t, d: jobs.read_daily_update_counts(s, t, DAILY_SCHEMA), None),
    "xml": ("project_docs", jobs.start_xml_import, lambda s, t, d: jobs.read_xml_rows(s, t, xml_row_schema(s, d)), batch.import_project_xml),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stop_restart_and_replay(spark, sf_small, scratch, case):
    table_name, start, read, expected = CASES[case]
    source = read_table(spark, sf_small, table_name)
    landing = f"{scratch}/landing"
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    # The job stops after the first file, resumes when the others have landed, and then
    # replays its last batch as after a failure between writing the sink and committing.
    _land(source, landing, 3, only=[0])
    _run(start, landing, spark, table, checkpoint)
    _land(source, landing, 3, only=[1, 2])
    _run(start, landing, spark, table, checkpoint)
    _forget_last_commit(checkpoint)
    _run(start, landing, spark, table, checkpoint)
    got = read(spark, table, sf_small)
    if expected is not None:
        want = expected(spark, sf_small)
    elif case == "alerts":
        parts = inputs.participants(spark, sf_small)
        from grantscope.operators.building import current_participants

        want = (current_participants(parts).filter("role = 'coordinator'").groupBy("framework", "proj_rcn")
                .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    else:
        want = source.groupBy(F.to_date("content_update").alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("rcn").alias("n_projects"))
    assert rows_bag(got.collect()) == rows_bag(want.collect())


def test_participant_intake_replay_is_exactly_once(spark, sf_small, scratch):
    source = read_table(spark, sf_small, "org_export")
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    _land(source, landing, 3)
    _run(jobs.start_participant_intake, landing, spark, table, checkpoint)
    _forget_last_commit(checkpoint)
    _run(jobs.start_participant_intake, landing, spark, table, checkpoint)
    got = jobs.read_participants_table(spark, table)
    assert rows_bag(got.collect()) == rows_bag(batch.load_participants(spark, sf_small).collect())


def test_cohort_funding_waits_for_late_projects(spark, sf_small, scratch):
    participants, projects = (read_table(spark, sf_small, name) for name in ("org_export", "proj_export"))
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"

    def run():
        streams = [stream_parquet(spark, f"{scratch}/{name}", max_files_per_trigger=1) for name in ("orgs", "projects")]
        jobs.run_to_end(jobs.start_cohort_funding(*streams, table, checkpoint))

    # Some participants arrive before their projects, others after them, and a batch is replayed.
    _land(participants, f"{scratch}/orgs", 2, only=[0])
    _land(projects, f"{scratch}/projects", 3, only=[0])
    run()
    _land(projects, f"{scratch}/projects", 3, only=[1])
    _land(participants, f"{scratch}/orgs", 2, only=[1])
    run()
    _land(projects, f"{scratch}/projects", 3, only=[2])
    run()
    _forget_last_commit(checkpoint)
    run()
    got = jobs.read_cohort_funding(spark, table, inputs.cohort(spark, sf_small))
    assert rows_bag(got.collect()) == rows_bag(batch.cohort_funding(spark, sf_small).collect())
