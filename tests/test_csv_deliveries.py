"""Export files as downloaded: records against Python's csv module, curated rows, deliveries."""

from __future__ import annotations

import csv
import io
import random

import pytest

from grantscope.operators import building
from grantscope.plans import batch, inputs, pipeline
from grantscope.sources.csv_files import csv_parts, csv_records, read_csv_texts
from grantscope.sources.exports import participants_from_csv, projects_from_csv, typed_participants, typed_projects
from grantscope.sources.tables import read_table
from tests.comparison import rows_bag

# Made-up files with everything that the format allows.
ODD = [
    "", "﻿", "a;b\n", '﻿"a";b;c\r\n"x;""y""";;"line\r\nbreak"\r\n\r\n1;2;3', 'a\n""\n"""";\n' , "b;a\né;\"\"\"\"\"\"\n;\n",
]


def parsed(body):
    rows = [r for r in csv.reader(io.StringIO(body.lstrip("﻿"), newline=""), delimiter=";") if r]
    return [(tuple(rows[0]), tuple(r)) for r in rows[1:]]


def rewritten(body, chance):
    """The same records in two files with columns in another order, all quoted or only where needed."""
    rows = parsed(body)
    order = chance.sample(range(len(rows[0][0])), len(rows[0][0]))
    cut = len(rows) // 2
    for part in (rows[:cut], rows[cut:]):
        out = io.StringIO(newline="")
        writer = csv.writer(out, delimiter=";", quoting=chance.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]), lineterminator=chance.choice(["\n", "\r\n"]))
        writer.writerows([[r[i] for i in order] for r in [rows[0][0], *(fields for _, fields in part)]])
        yield chance.choice(["", "﻿"]) + out.getvalue()


@pytest.fixture(params=["small", "odd"])
def data_dir(request, sf_small, odd_dir):
    return {"small": sf_small, "odd": odd_dir}[request.param]


def test_records(spark, odd_dir):
    bodies = ODD + [r.body for r in read_table(spark, odd_dir, "export_files").collect()]
    got = csv_records(spark.createDataFrame(enumerate([*bodies, None]), "i int, body string"))
    want = [(i, *record) for i, body in enumerate(bodies) if body.strip("﻿") for record in parsed(body)]
    assert sorted((r.i, tuple(r.names), tuple(r.fields)) for r in got.collect()) == sorted(want)


def test_records_of_a_long_file(spark):
    # Were every record to carry the whole file along, these would take some 40 GB.
    body = "a;b\n" + "".join(f"{i};some text of a made-up record\n" for i in range(30_000))
    got = csv_records(spark.createDataFrame([(body,)], "body string"))
    assert got.selectExpr("count(*)", "sum(fields[0])", "min(names[1])").first() == (30_000, 29_999 * 15_000, "b")


@pytest.mark.parametrize("part_bytes", [1, 30])
def test_long_files_are_split_in_parts(spark, odd_dir, part_bytes):
    bodies = ODD + ['\n\r\n"a\n""b";c\n\n1;"2\n\n3"\n4;5', *(r.body for r in read_table(spark, odd_dir, "export_files").collect())]
    files = spark.createDataFrame([*enumerate(bodies), (-1, None)], "i int, body string")
    records = [(i, *record) for i, body in enumerate(bodies) if body.strip("﻿") for record in parsed(body)]
    longest = max(len(";".join(f'"{field}"' for field in fields).encode()) for _, _, fields in records)
    parts = csv_parts(files, part_bytes)
    assert parts.count() > len(bodies) and parts.selectExpr("max(octet_length(part))").first()[0] < part_bytes + 2 * longest
    got = csv_records(files, part_bytes).collect()
    assert sorted((r.i, tuple(r.names), tuple(r.fields)) for r in got) == sorted(records)


def test_curated_rows_do_not_depend_on_how_files_are_cut(spark, data_dir, scratch):
    files = read_table(spark, data_dir, "export_files").collect()
    tables = {"projects": [], "organizations": []}
    for f in files:
        tables[f.kind] += [dict(zip(names, fields), file=f.framework) for names, fields in parsed(f.body)]
    # The same rows as plain tables of text, typed by Spark's casts.
    frame = lambda kind: spark.createDataFrame([{k: v or None for k, v in r.items()} for r in tables[kind]], ", ".join(f"{c} string" for c in tables[kind][0]))
    frame("projects").createOrReplaceTempView("csv_projects")
    frame("organizations").createOrReplaceTempView("csv_organizations")
    projects = spark.sql("""SELECT frameworkProgramme framework_programme, bigint(rcn) rcn, bigint(id) id, acronym, status, programme, topics, title,
        date(startDate) start_date, date(endDate) end_date, totalCost total_cost, ecMaxContribution ec_max_contribution, call,
        fundingScheme funding_scheme, timestamp(null) content_update FROM csv_projects""")
    participants = spark.sql("""SELECT file framework, bigint(projectRcn) project_rcn, bigint(id) org_id, role, name, shortName short_name,
        activityType activity_type, boolean(endOfParticipation) end_of_participation, ecContribution ec_contribution, country, city FROM csv_organizations""")
    cohort = inputs.cohort(spark, data_dir)
    want = rows_bag(building.curate(building.build_active(typed_projects(projects), typed_participants(participants)), cohort).collect())
    assert want and rows_bag(batch.curate_from_csv_exports(spark, data_dir).collect()) == want
    chance = random.Random(1)
    cut = [(f.framework, f.kind, body) for f in files for body in rewritten(f.body, chance)]
    again = spark.createDataFrame(cut, "framework string, kind string, body string")
    assert rows_bag(pipeline.curate_csv_files(again, cohort, scratch).collect()) == want
    exported = [r for name in read_csv_texts(spark, f"{scratch}/curated_csv").collect() for r in parsed(name.body)]
    assert len(exported) == want.total()


def test_delivery_replaces_its_projects(spark, odd_dir, scratch):
    data_dir = odd_dir
    cohort, files = inputs.cohort(spark, data_dir), inputs.export_files(spark, data_dir)
    stored_projects, stored_participants = inputs.projects(spark, data_dir), inputs.participants(spark, data_dir)
    # One stored project comes again without participants, others with new ones.
    projects = projects_from_csv(files).union(stored_projects.limit(1).select(*projects_from_csv(files).columns))
    participants = participants_from_csv(files)
    keys = [tuple(r) for r in projects.select("framework", "proj_rcn").distinct().collect()]
    fresh = lambda df, wanted: spark.createDataFrame([r for r in df.collect() if ((r.framework, r.proj_rcn) in keys) == wanted], df.schema)
    want = rows_bag(building.curate(building.build_active(
        fresh(stored_projects, False).union(fresh(projects, True)), fresh(stored_participants, False).union(fresh(participants, True)),
    ), cohort).collect())
    tables = pipeline.ParticipationTables(spark, scratch, cohort)
    tables.load(stored_projects, stored_participants)
    assert rows_bag(tables.curated.read().collect()) == rows_bag(inputs.curated(spark, data_dir).collect())
    for _ in range(2):
        tables.load(projects, participants)
        assert rows_bag(tables.curated.read().collect()) == want
    tables.load(projects.limit(0), participants)
    assert rows_bag(tables.curated.read().collect()) == want
