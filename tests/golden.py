"""A small made-up pair of exports with one planted defect per cleaning rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# projectRcn;id;role;endOfParticipation;ecContribution;country;city;note  (note plays contact_type)
PARTICIPANT_LINES = """\
1;1;coordinator;false;100,50;NL;Rotterdam;first contact
1;1;coordinator;false;100,50;NL;Rotterdam;second contact
1;5;participant;false;1.200,00;NL;Utrecht;grouping mark
1;;participant;false;10;DE;Bonn;no id
2;3;coordinator;false;300;NL;Wageningen;plain
2;8;participant;false;20;NA;Windhoek;NA is a country
2;9;participant;false;30;;SKOPJE;country filled
2;10;participant;false;35;XX;Bitola;country overwritten
2;5;participant;;40;NL;Utrecht;null flag
11;5;coordinator;true;0;NL;Utrecht;ended coordinator
11;2;coordinator;false;500;NL;Tilburg;anchor
11;3;participant;false;60;NL;Wageningen;canonical
11;4;participant;false;40;NL;Wageningen;alias
11;6;partner;false;;NL;Eindhoven;all-null group
12;4;coordinator;false;70;NL;Wageningen;alias only
12;7;participant;false;5;NL;;duplicate that stays
12;7;participant;false;5;NL;;duplicate that stays
13;3;partner;false;;NL;Wageningen;canonical with no amount
13;4;coordinator;false;80;NL;Wageningen;alias holds the money
99;1;participant;false;1;NL;Rotterdam;no such project"""

PROJECTS = [(1, "FP7", "ONG"), (2, "FP7", "CLO"), (3, "FP7", "CAN"), (11, "H2020", "SIGNED"), (12, "H2020", "CLOSED"), (13, "H2020", "SIGNED")]
COHORT = [("EUR", 1), ("TU", 2), ("WUR", 3), ("WUR", 4), ("UU", 5), ("TUe", 6), ("TUD", 7)]
ALIASES = [(3, 3), (4, 3)]
ANCHORS = ("EUR", "TU")


def _blank(v):
    return None if v == "" else v


def org_export(spark: SparkSession) -> DataFrame:
    rows = []
    for line in PARTICIPANT_LINES.splitlines():
        rcn, oid, role, end, contr, country, city, note = line.split(";")
        rows.append((
            "FP7" if int(rcn) < 10 else "H2020", int(rcn), int(oid) if oid else None, role, f"ORG {oid or 'X'}",
            "S", "HES", {"true": True, "false": False}.get(end), _blank(contr), _blank(country), _blank(city), note,
        ))
    schema = ("framework string, project_rcn bigint, org_id bigint, role string, name string, short_name string, "
              "activity_type string, end_of_participation boolean, ec_contribution string, country string, city string, contact_type string")
    return spark.createDataFrame(rows, schema)


def proj_export(spark: SparkSession) -> DataFrame:
    rows = [(fw, rcn, rcn + 1000, f"P{rcn}", status, "PROG", "T", "Title", dt.date(2014, 1, 1), dt.date(2016, 1, 1),
             "1000,00", "900,00", "CALL", "S1", dt.datetime(2020, 1, 1)) for rcn, fw, status in PROJECTS]
    schema = ("framework_programme string, rcn bigint, id bigint, acronym string, status string, programme string, topics string, "
              "title string, start_date date, end_date date, total_cost string, ec_max_contribution string, call string, "
              "funding_scheme string, content_update timestamp")
    return spark.createDataFrame(rows, schema)


def cohort(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(a, f"Institution {i}", i) for a, i in COHORT], "acro string, name string, part_id bigint")


def aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ALIASES, "part_id bigint, canonical_id bigint")
