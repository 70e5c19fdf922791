"""Column names and types of the typed tables."""

from __future__ import annotations

from pyspark.sql import types as T

PROJECT_COLUMNS = [
    "framework", "proj_rcn", "proj_id", "acronym", "status", "programme", "topics", "title",
    "start_date", "end_date", "total_cost", "ec_max_contr", "call", "funding_scheme",
]
PROJECT_VERSION_COLUMN = "content_update"

# The ten participant columns after projection; FP7 contact duplicates are equal over them.
PARTICIPANT_COLUMNS = [
    "proj_rcn", "part_id", "role", "name", "short_name", "activity_type", "end_of_part",
    "ec_contr", "country", "city",
]
LOADED_PARTICIPANT_COLUMNS = ["framework", *PARTICIPANT_COLUMNS]

# The 23 columns of a participation row: 14 project columns, then 9 participant columns.
PARTICIPATION_COLUMNS = PROJECT_COLUMNS + PARTICIPANT_COLUMNS[1:]
COHORT_COLUMNS = ["d_uni_acro", "d_uni"]
CURATED_COLUMNS = PARTICIPATION_COLUMNS + COHORT_COLUMNS

# Raw export columns.
ORG_EXPORT_COLUMNS = [
    "framework", "project_rcn", "org_id", "role", "name", "short_name", "activity_type",
    "end_of_participation", "ec_contribution", "country", "city", "contact_type",
]

# What the funding stream adds up.
FUNDING_SCHEMA = T.StructType([
    T.StructField("framework", T.StringType()), T.StructField("part_id", T.LongType()), T.StructField("contr", T.DecimalType(28, 2)),
])

XML_PROJECT_COLUMNS = [
    "source", "handle", "rcn", "acro", "title", "call_id", "total_cost", "start_date", "end_date",
]
XML_ORGANISATION_COLUMNS = [
    "part_rcn", "part_legal_name", "part_country", "part_contr", "part_is_coord", "part_terminated",
]
XML_ROW_COLUMNS = XML_PROJECT_COLUMNS + XML_ORGANISATION_COLUMNS
