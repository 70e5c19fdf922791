"""The shared inputs of the jobs, as lazy DataFrames over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import building
from grantscope.sources.exports import typed_participants, typed_projects
from grantscope.sources.tables import read_table
from grantscope.sources.xml_documents import organisation_rows, parse_documents


def projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_projects(read_table(spark, data_dir, "proj_export"))


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_participants(read_table(spark, data_dir, "org_export"))


def current_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return building.current_project_versions(projects(spark, data_dir))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return building.build_raw(projects(spark, data_dir), participants(spark, data_dir))


def active(spark: SparkSession, data_dir: str) -> DataFrame:
    return building.build_active(projects(spark, data_dir), participants(spark, data_dir))


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_members")


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_aliases")


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return building.curate(active(spark, data_dir), cohort(spark, data_dir))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def h2020_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants(spark, data_dir).filter(F.col("framework") == "H2020")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "project_docs")


def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(documents(spark, data_dir))


def xml_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return organisation_rows(parsed_documents(spark, data_dir))
