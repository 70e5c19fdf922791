"""Contributions in the project documents against those in the participant export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.parsing import trimmed
from grantscope.operators.building import without_contact_duplicates
from grantscope.session import broadcast_if_small, stored

_PROJECT = ["framework", "proj_rcn"]
_AMOUNT = "decimal(28,2)"


def _amounts(rows: DataFrame, org: str, name: str, contr: str) -> DataFrame:
    """Contributions per project, organisation and spelling of its name; from it all else follows."""
    spelled = rows.where(F.col(org).isNotNull()).withColumn("name_key", F.upper(trimmed(name)))
    return stored(spelled.groupBy(*_PROJECT, org, "name_key").agg(F.sum(contr).alias("contr")), f"{org}-amounts")


def differing_contributions(xml_rows: DataFrame, participants: DataFrame) -> DataFrame:
    """Organisations whose contribution to a project differs between the two sources.

    The sources number organisations differently.  Two ids are linked if they occur under one name in
    at least one project, and the link then holds in every project, whatever the spelling there.  The
    result has a row for each project and linked pair that occurs in it with different sums; a
    missing sum differs from every amount.  Ended participations count, contact duplicates do not.
    """
    documents = xml_rows.withColumns({"framework": F.upper("source"), "proj_rcn": F.col("rcn").try_cast("long")})
    # Only plain digits name a project: neither "007" nor " 7" is project 7.
    documents = documents.where(F.col("proj_rcn").cast("string") == F.col("rcn"))
    exported = without_contact_duplicates(participants).withColumns({"export_framework": F.col("framework"), "framework": F.upper("framework")})
    frameworks = broadcast_if_small(exported.select("framework", "export_framework").distinct())
    xml = _amounts(documents, "part_rcn", "part_legal_name", "part_contr")
    export = _amounts(exported, "part_id", "name", "ec_contr")
    links = xml.where("name_key != ''").join(export, [*_PROJECT, "name_key"]).select("part_rcn", "part_id").distinct()
    total = lambda rows, org, name: rows.groupBy(*_PROJECT, org).agg(F.sum("contr").cast(_AMOUNT).alias(name))
    both = (
        total(xml, "part_rcn", "xml_contr").join(broadcast_if_small(links), "part_rcn")
        .join(total(export, "part_id", "export_contr"), [*_PROJECT, "part_id"])
    )
    return both.where(~F.col("xml_contr").eqNullSafe(F.col("export_contr"))).join(frameworks, "framework").select(
        F.col("export_framework").alias("framework"), "proj_rcn", "part_rcn", "part_id", "xml_contr", "export_contr"
    )
