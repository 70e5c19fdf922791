"""Typed rows from the project and participant exports.

Both exports carry money as decimal-comma text and differ in which text means "missing": for
projects empty text and ``NA``, for participants empty text only, so the country code ``NA``
(Namibia) survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.parsing import EMPTY_ONLY, EMPTY_OR_NA, clean_text, parse_decimal_comma
from grantscope.sources.csv_files import csv_records, named_fields

_PROJECT_TEXT = ["acronym", "status", "programme", "topics", "title", "call", "funding_scheme"]
_PARTICIPANT_TEXT = ["role", "name", "short_name", "activity_type", "country", "city"]

# Header names of the export files with the columns they fill.
_PROJECT_FIELDS = {
    "frameworkProgramme": ("framework_programme", "string"),
    "rcn": ("rcn", "bigint"),
    "id": ("id", "bigint"),
    "acronym": ("acronym", "string"),
    "status": ("status", "string"),
    "programme": ("programme", "string"),
    "topics": ("topics", "string"),
    "title": ("title", "string"),
    "startDate": ("start_date", "date"),
    "endDate": ("end_date", "date"),
    "totalCost": ("total_cost", "string"),
    "ecMaxContribution": ("ec_max_contribution", "string"),
    "call": ("call", "string"),
    "fundingScheme": ("funding_scheme", "string"),
}
_PARTICIPANT_FIELDS = {
    "projectRcn": ("project_rcn", "bigint"),
    "id": ("org_id", "bigint"),
    "role": ("role", "string"),
    "name": ("name", "string"),
    "shortName": ("short_name", "string"),
    "activityType": ("activity_type", "string"),
    "endOfParticipation": ("end_of_participation", "boolean"),
    "ecContribution": ("ec_contribution", "string"),
    "country": ("country", "string"),
    "city": ("city", "string"),
}


def projects_from_csv(files: DataFrame) -> DataFrame:
    """Typed project rows of all files of kind ``projects`` in ``files(framework, kind, body)``."""
    rows = named_fields(csv_records(files.where("kind = 'projects'")), _PROJECT_FIELDS)
    return typed_projects(rows.withColumn("content_update", F.lit(None).cast("timestamp")))


def participants_from_csv(files: DataFrame) -> DataFrame:
    """Typed participant rows of all files of kind ``organizations``; the framework is the file's."""
    records = csv_records(files.where("kind = 'organizations'"))
    return typed_participants(named_fields(records, _PARTICIPANT_FIELDS, F.col("framework")))


def typed_projects(proj_export: DataFrame) -> DataFrame:
    """One typed project row per export row; versions and repeats are kept."""
    text = {c: clean_text(c, EMPTY_OR_NA) for c in _PROJECT_TEXT}
    return proj_export.select(
        clean_text("framework_programme", EMPTY_OR_NA).alias("framework"),
        F.col("rcn").alias("proj_rcn"),
        F.col("id").alias("proj_id"),
        text["acronym"].alias("acronym"),
        text["status"].alias("status"),
        text["programme"].alias("programme"),
        text["topics"].alias("topics"),
        text["title"].alias("title"),
        F.col("start_date"),
        F.col("end_date"),
        parse_decimal_comma("total_cost", EMPTY_OR_NA).alias("total_cost"),
        parse_decimal_comma("ec_max_contribution", EMPTY_OR_NA).alias("ec_max_contr"),
        text["call"].alias("call"),
        text["funding_scheme"].alias("funding_scheme"),
        F.col("content_update"),
    )


def typed_participants(org_export: DataFrame) -> DataFrame:
    """One typed participant row per export row; the contact-person kind is not carried."""
    text = {c: clean_text(c, EMPTY_ONLY) for c in _PARTICIPANT_TEXT}
    return org_export.select(
        F.col("framework"),
        F.col("project_rcn").alias("proj_rcn"),
        F.col("org_id").alias("part_id"),
        text["role"].alias("role"),
        text["name"].alias("name"),
        text["short_name"].alias("short_name"),
        text["activity_type"].alias("activity_type"),
        F.col("end_of_participation").alias("end_of_part"),
        parse_decimal_comma("ec_contribution", EMPTY_ONLY).alias("ec_contr"),
        text["country"].alias("country"),
        text["city"].alias("city"),
    )
