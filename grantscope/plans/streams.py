"""Streaming jobs over a data folder, run over all available input and read back as tables.

Each job streams one stored table, keeps its checkpoint and output below a fresh folder of the
scratch root (``spark.checkpoint.dir``), runs until the input is exhausted and returns its
table.  The ``start_*`` functions of :mod:`grantscope.streaming.jobs` run the same jobs
continuously against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grantscope.plans import inputs
from grantscope.session import run_folder
from grantscope.sources.exports import typed_projects
from grantscope.sources.tables import read_table, table_path
from grantscope.sources.xml_documents import organisation_rows, parse_documents, rejected_documents
from grantscope.streaming import jobs
from grantscope.streaming.sources import stream_parquet

ALERT_SCHEMA = T.StructType([
    T.StructField("framework", T.StringType()), T.StructField("proj_rcn", T.LongType()), T.StructField("n", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("rcn", T.LongType()), T.StructField("n_rows", T.LongType()),
])


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def project_version_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    return typed_projects(read_table(spark, data_dir, "proj_export")).schema


def xml_row_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    return organisation_rows(parse_documents(inputs.documents(spark, data_dir))).schema


def xml_reject_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    return rejected_documents(parse_documents(inputs.documents(spark, data_dir))).schema


def stream_participant_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_participant_intake")
    source = stream_parquet(spark, table_path(data_dir, "org_export"))
    jobs.run_to_end(jobs.start_participant_intake(source, table, checkpoint))
    return jobs.read_participants_table(spark, table)


def stream_project_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_project_upserts")
    source = stream_parquet(spark, table_path(data_dir, "proj_export"))
    jobs.run_to_end(jobs.start_project_upserts(source, table, checkpoint))
    return jobs.read_current_projects(spark, table, project_version_schema(spark, data_dir))


def stream_xml_import(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_xml_import")
    source = stream_parquet(spark, table_path(data_dir, "project_docs"))
    jobs.run_to_end(jobs.start_xml_import(source, table, checkpoint))
    return jobs.read_xml_rows(spark, table, xml_row_schema(spark, data_dir))


def stream_cohort_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_cohort_funding")
    source = stream_parquet(spark, table_path(data_dir, "org_export"))
    projects = stream_parquet(spark, table_path(data_dir, "proj_export"))
    jobs.run_to_end(jobs.start_cohort_funding(source, projects, table, checkpoint))
    return jobs.read_cohort_funding(spark, table, inputs.cohort(spark, data_dir))


def stream_coordinator_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_coordinator_alerts")
    source = stream_parquet(spark, table_path(data_dir, "org_export"))
    jobs.run_to_end(jobs.start_coordinator_alerts(source, table, checkpoint))
    return jobs.read_coordinator_alerts(spark, table, ALERT_SCHEMA)


def stream_daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_daily_update_counts")
    source = stream_parquet(spark, table_path(data_dir, "proj_export"))
    jobs.run_to_end(jobs.start_daily_update_counts(source, table, checkpoint))
    return jobs.read_daily_update_counts(spark, table, DAILY_SCHEMA)
