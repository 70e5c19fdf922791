"""The streaming jobs.  Each ``start_*`` function starts a query; each ``read_*`` reads its table.

``run_to_end`` runs a query over everything available and waits, which is how batch callers and
tests use them; a long-running deployment starts them with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantscope.operators import building
from grantscope.rules import COORDINATOR, DEDUPLICATED_FRAMEWORKS
from grantscope.schemas import FUNDING_SCHEMA, LOADED_PARTICIPANT_COLUMNS, PARTICIPANT_COLUMNS, XML_ROW_COLUMNS
from grantscope.session import broadcast_if_small
from grantscope.sources.exports import typed_participants, typed_projects
from grantscope.sources.xml_documents import organisation_rows, parse_documents, rejected_documents
from grantscope.streaming.sinks import batch_writer, read_batches


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Participant intake: append typed rows, exactly once.


def start_participant_intake(org_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    typed = typed_participants(org_stream)
    return _writer(typed, checkpoint, "append", trigger).format("parquet").option("path", table).start()


def read_participants_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LOADED_PARTICIPANT_COLUMNS)


# Current projects: the newest version per project, late older versions ignored.


def _newest_version(projects: DataFrame) -> DataFrame:
    return building.current_project_versions(projects)


def start_project_upserts(proj_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """State holds the newest version per project; each batch writes the projects it changed."""
    current = _newest_version(typed_projects(proj_stream))
    sink = batch_writer({"versions": lambda b: b}, table)
    return _writer(current, checkpoint, "update", trigger).foreachBatch(sink).start()


def read_current_projects(spark: SparkSession, table: str, schema) -> DataFrame:
    """Resolve the version log: the newest version per project wins, whichever batch wrote it."""
    versions = read_batches(spark, f"{table}/versions", schema).drop("batch_id")
    return _newest_version(versions)


# XML import: parsed rows and quarantined documents, each document once.


def start_xml_import(doc_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    parsed = parse_documents(doc_stream).drop("body")
    sink = batch_writer({"rows": organisation_rows, "rejects": rejected_documents}, table)
    return _writer(parsed, checkpoint, "append", trigger).foreachBatch(sink).start()


def read_xml_rows(spark: SparkSession, table: str, schema) -> DataFrame:
    return read_batches(spark, f"{table}/rows", schema).select(*XML_ROW_COLUMNS)


def read_xml_rejects(spark: SparkSession, table: str, schema) -> DataFrame:
    return read_batches(spark, f"{table}/rejects", schema).select("file_name", "source")


# Cohort funding totals, kept up to date as participant rows arrive.


def _current_participants_stream(typed: DataFrame) -> DataFrame:
    """Rows not ended; FP7 rows equal over the ten columns count once, across batches too."""
    live = typed.filter(F.col("end_of_part") == F.lit(False))
    dedupe = F.col("framework").isin(list(DEDUPLICATED_FRAMEWORKS))
    once = live.filter(dedupe).dropDuplicates(["framework", *PARTICIPANT_COLUMNS])
    return once.unionByName(live.filter(~dedupe))


def start_cohort_funding(
    org_stream: DataFrame, proj_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Funding per framework and organisation, added up as participants and their projects arrive.

    Either may come first, in any batch: each waits in the state for the other.  The cohort is applied
    when the table is read, so it may change at any time.  Each batch writes what it adds.
    """
    parts = _current_participants_stream(typed_participants(org_stream)).filter(F.col("part_id").isNotNull())
    projects = typed_projects(proj_stream).select("framework", "proj_rcn")
    funded = parts.select("framework", "proj_rcn", "part_id", "ec_contr").join(projects, ["framework", "proj_rcn"])
    added = lambda b: b.groupBy("framework", "part_id").agg(F.sum("ec_contr").alias("contr"))
    return _writer(funded, checkpoint, "append", trigger).foreachBatch(batch_writer({"added": added}, table)).start()


def read_cohort_funding(spark: SparkSession, table: str, cohort: DataFrame) -> DataFrame:
    """Totals per framework and cohort member so far."""
    added = read_batches(spark, f"{table}/added", FUNDING_SCHEMA)
    members = broadcast_if_small(building.cohort_lookup(cohort)).withColumnRenamed("acro", "d_uni_acro")
    return added.join(members, "part_id").groupBy("framework", "d_uni_acro").agg(
        F.sum("contr").cast("decimal(28,2)").alias("total_contr")
    )


# Coordinator alerts: projects that come to have more than one current coordinator row.


def start_coordinator_alerts(org_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each batch writes an alert row for every project whose count changed and exceeds one."""
    parts = _current_participants_stream(typed_participants(org_stream))
    counts = parts.filter(F.col("role") == COORDINATOR).groupBy("framework", "proj_rcn").agg(F.count(F.lit(1)).alias("n"))
    sink = batch_writer({"alerts": lambda b: b.filter(F.col("n") > 1)}, table)
    return _writer(counts, checkpoint, "update", trigger).foreachBatch(sink).start()


def read_coordinator_alerts(spark: SparkSession, table: str, schema) -> DataFrame:
    """The latest count per alerted project (counts only grow)."""
    alerts = read_batches(spark, f"{table}/alerts", schema)
    return alerts.groupBy("framework", "proj_rcn").agg(F.max("n").alias("n"))


# Daily counts of project export rows and distinct projects.


def start_daily_update_counts(proj_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """State counts rows per (day, project); late rows land in their own day."""
    per_project_day = proj_stream.groupBy(F.to_date("content_update").alias("day"), "rcn").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    sink = batch_writer({"counts": lambda b: b}, table)
    return _writer(per_project_day, checkpoint, "update", trigger).foreachBatch(sink).start()


def read_daily_update_counts(spark: SparkSession, table: str, schema) -> DataFrame:
    counts = read_batches(spark, f"{table}/counts", schema)
    latest = counts.groupBy("day", "rcn").agg(F.max("n_rows").alias("n_rows"))
    return latest.groupBy("day").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_projects"))
