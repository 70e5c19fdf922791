"""Contributions of both sources compared row by row in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grantscope.operators.reconciliation import differing_contributions
from grantscope.operators.reports import terminated_partner_amounts
from grantscope.plans import inputs
from tests.comparison import rows_bag


def slow_differences(xml_rows, participants):
    seen, exported = set(), []
    for r in participants:
        if r.framework != "FP7" or tuple(r) not in seen:
            exported.append(r)
            seen.add(tuple(r))
    sums, names = defaultdict(list), defaultdict(set)
    for r in xml_rows:
        if r.part_rcn is not None and r.rcn is not None:
            key = (r.source.upper(), r.rcn)
            sums[key, "xml", r.part_rcn].append(r.part_contr)
            names[key, (r.part_legal_name or "").strip().upper()].add(("xml", r.part_rcn))
    for r in exported:
        if r.part_id is not None:
            key = (r.framework.upper(), str(r.proj_rcn))
            sums[key, "export", r.part_id].append(r.ec_contr)
            names[key, (r.name or "").strip().upper()].add(("export", r.part_id))
    links = {(a, b) for (_, name), ids in names.items() if name for s, a in ids if s == "xml" for t, b in ids if t == "export"}
    total = lambda amounts: sum(a for a in amounts if a is not None) if any(a is not None for a in amounts) else None
    return [
        (key[0], int(key[1]), a, b, total(sums[key, "xml", a]), total(sums[key, "export", b]))
        for key, source, a in list(sums) if source == "xml" for x, b in links
        if x == a and (key, "export", b) in sums and total(sums[key, "xml", a]) != total(sums[key, "export", b])
    ]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stored_rows(spark, sf_small, odd_dir, folder):
    data_dir = {"small": sf_small, "odd": odd_dir}[folder]
    xml_rows, participants = inputs.xml_rows(spark, data_dir), inputs.participants(spark, data_dir)
    want = slow_differences(xml_rows.collect(), participants.collect())
    assert want and rows_bag(differing_contributions(xml_rows, participants).collect()) == rows_bag(want)


def test_terminated_partners(spark, odd_dir):
    rows = inputs.xml_rows(spark, odd_dir)
    by_project, want = defaultdict(list), defaultdict(lambda: [0, 0])
    for r in rows.collect():
        by_project[r.rcn].append(r)
    for members in by_project.values():
        missing = [r.part_contr is None for r in members]
        amounts = "none" if all(missing) else "some" if any(missing) else "all"
        for r in members:
            group = want[r.source, amounts, r.part_terminated]
            group[0] += 1
            group[1] += r.part_contr is None
    got = terminated_partner_amounts(rows).collect()
    assert rows_bag(got) == rows_bag([(*key, n, m, m / n) for key, (n, m) in want.items()])


def test_links_hold_in_every_project(spark):
    # Made-up rows: organisation "a" is 1 in project 5, so it is 1 in project 6 too, whatever its name.
    xml = spark.createDataFrame(
        [("fp7", "5", "a", " Lab ", 1), ("fp7", "6", "a", "other", None), ("fp7", "06", "a", "lab", 9), ("fp7", "6", None, "lab", 9), ("h2020", "6", "a", "", 1), ("fp7", "7", "b", "", 1)],
        "source string, rcn string, part_rcn string, part_legal_name string, part_contr int").withColumn("part_contr", F.col("part_contr").cast("decimal(18,2)"))
    columns = "role string, short_name string, activity_type string, end_of_part boolean, country string, city string"
    rows = [("FP7", 5, 1, "LAB", 1), ("FP7", 5, 1, "LAB", 1), ("FP7", 6, 1, None, 0), ("H2020", 6, 1, "x", 1), ("H2020", 6, 1, "x", 1), ("FP7", 7, 2, "", 3)]
    export = spark.createDataFrame([(*r, *[None] * 6) for r in rows], f"framework string, proj_rcn long, part_id long, name string, ec_contr int, {columns}").withColumn("ec_contr", F.col("ec_contr").cast("decimal(18,2)"))
    assert sorted(tuple(r) for r in differing_contributions(xml, export).collect()) == [("FP7", 6, "a", 1, None, 0), ("H2020", 6, "a", 1, 1, 2)]
