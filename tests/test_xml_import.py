"""The XML import against a brute-force parse of each document with Python's own XML parser."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from grantscope.plans import batch
from grantscope.plans.pipeline import import_xml_folders
from grantscope.sources.xml_documents import (
    organisation_rows, parse_documents, project_fields, read_xml_folder, rejected_documents,
)
from tests.comparison import rows_bag

GOLDEN = """<?xml version="1.0" encoding="UTF-8"?>
<project xmlns="http://example.org/grants">
  <rcn>1</rcn>
  <acronym>ALPHA</acronym>
  <title> Soil &amp; water </title>
  <totalCost>1500.5</totalCost>
  <startDate>2014-01-01</startDate>
  <relations>
    <associations>
      <call><identifier>FIRST</identifier></call>
      <call><identifier>SECOND</identifier></call>
      <organization type="coordinator" ecContribution="1000.25" terminated="false">
        <rcn>7</rcn><legalName>NORTH UNIVERSITY</legalName>
        <address><country>NL</country></address>
      </organization>
      <organization type="coordinator" ecContribution="0" terminated="false">
        <rcn>8</rcn><legalName>NORTH CLINIC</legalName>
        <address><country>NA</country></address>
      </organization>
      <organization type="participant" terminated="true">
        <rcn>7</rcn><legalName>NORTH UNIVERSITY</legalName>
      </organization>
    </associations>
  </relations>
</project>
"""
NO_ORGS = '<project xmlns="http://example.org/grants"><rcn>2</rcn><startDate>2015/02/03T10:00</startDate></project>'
TRUNCATED = GOLDEN[:300]
NO_TYPE = ('<project><rcn>3</rcn><acronym/><totalCost>tbd</totalCost><relations><associations>'
           '<organization ecContribution="5"><rcn>9</rcn></organization></associations></relations></project>')
TRAILING_JUNK = NO_ORGS + "<junk>"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _path(el, names):
    found = [el]
    for n in names:
        found = [c for f in found for c in _children(f, n)]
    return found


def _text(els):
    if not els:
        return None
    return "".join(els[0].itertext())


def _number(text):
    if text is None:
        return None
    try:
        v = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    return v.quantize(Decimal("0.01"))


def _date(text):
    import datetime as dt
    import re

    if text is None:
        return None
    m = re.match(r"^(\d{4})([-/])(\d{2})\2(\d{2})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(3)), int(m.group(4)))
    except ValueError:
        return None


def expected_rows(file_name, source, body):
    """Rows by the import's rules, or None when the body is not well-formed."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    proj = [
        source, file_name,
        _text(_children(root, "rcn")), _text(_children(root, "acronym")), _text(_children(root, "title")),
        _text(_path(root, ["relations", "associations", "call", "identifier"])),
        _number(_text(_children(root, "totalCost"))),
        _date(_text(_children(root, "startDate"))), _date(_text(_children(root, "endDate"))),
    ]
    rows = []
    for org in _path(root, ["relations", "associations", "organization"]):
        t = org.get("terminated")
        rows.append(tuple(proj + [
            _text(_children(org, "rcn")), _text(_children(org, "legalName")),
            _text(_path(org, ["address", "country"])),
            _number(org.get("ecContribution")),
            "Y" if org.get("type") == "coordinator" else "N",
            {"true": True, "false": False}.get(t),
        ]))
    return rows


def brute_force(docs):
    rows, rejects = [], []
    for file_name, source, body in docs:
        r = expected_rows(file_name, source, body)
        if r is None:
            rejects.append((file_name, source))
        else:
            rows.extend(r)
    return rows, rejects


def _docs(spark, items):
    return spark.createDataFrame(items, "file_name string, source string, body string")


def test_golden_document(spark):
    # Made-up documents for the test, including a truncated one.
    items = [("a.xml", "fp7", GOLDEN), ("b.xml", "fp7", NO_ORGS), ("c.xml", "h2020", TRUNCATED),
             ("d.xml", "h2020", NO_TYPE), ("e.xml", "h2020", TRAILING_JUNK)]
    parsed = parse_documents(_docs(spark, items))
    rows = organisation_rows(parsed).orderBy("handle", "part_rcn", "part_is_coord").collect()
    golden = [r for r in rows if r.handle == "a.xml"]
    assert [(r.part_rcn, r.part_country, r.part_contr, r.part_is_coord, r.part_terminated) for r in golden] == [
        ("7", None, None, "N", True), ("7", "NL", Decimal("1000.25"), "Y", False), ("8", "NA", Decimal("0.00"), "Y", False),
    ]
    assert {r.call_id for r in golden} == {"FIRST"}
    assert {r.title for r in golden} == {" Soil & water "}
    assert {r.end_date for r in golden} == {None}
    assert [(r.handle, r.part_is_coord, r.acro, r.total_cost) for r in rows if r.handle == "d.xml"] == [("d.xml", "N", "", None)]
    assert sorted(r.file_name for r in rejected_documents(parsed).collect()) == ["c.xml", "e.xml"]
    assert {r.handle for r in project_fields(parsed).collect()} == {"a.xml", "b.xml", "d.xml"}
    want_rows, want_rejects = brute_force(items)
    assert rows_bag(organisation_rows(parsed).collect()) == rows_bag(want_rows)
    assert sorted(want_rejects) == [("c.xml", "h2020"), ("e.xml", "h2020")]


# Made-up bodies, many of them deliberately broken.
A = "<project><title>a</title></project>"
BODIES = [
    A, f"\n{A}\n", f"<?xml version='1.0'?>{A}<!-- end --> <?note x?>", f"<?xml version='1.0'?>\n<!-- x -->\n<!DOCTYPE project>\n{A}",
    f"<!DOCTYPE project [<!ELEMENT title ANY>]>{A}", "<project/>", "<grant/>", "<project><title/></project>",
    "<project><title>foo <b>x &amp; &lt;y&gt;</b> bar &#60; <!-- z -->c</title></project>",
    A + A, "<grant/><grant/>", A + "text", "text" + A + "\n", f"<!-- x --> text {A}", A + "<junk>", A + "text</project>",
    A[:20], "<project><title>a</project>", f" <?xml version='1.0'?>{A}", A + "<?xml version='1.0'?>", "<![CDATA[x]]>" + A, "", " ",
    "<project><title><![CDATA[a <b>x</b> &lt; c > & d]]></title></project>", "<project><title>&lt;<![CDATA[<]]>-<![CDATA[]]]]><![CDATA[>&amp;]]></title></project>",
    "<project><!-- <![CDATA[ --><title>a<!-- ]]> --></title></project>", "<project><title><![CDATA[a</title></project>", "<project><![CDATA[ ]]><title>a</title></project>",

]


def test_well_formed_documents_are_told_from_others(spark):
    parsed = parse_documents(_docs(spark, [(str(i), "fp7", body) for i, body in enumerate(BODIES)] + [("null", "fp7", None)]))
    want, rejected = {}, {"null"}
    for i, body in enumerate(BODIES):
        try:
            want[str(i)] = _text(_children(ET.fromstring(body), "title"))
        except ET.ParseError:
            rejected.add(str(i))
    assert {r.handle: r.title for r in project_fields(parsed).collect()} == want
    assert {r.file_name for r in rejected_documents(parsed).collect()} == rejected
    plan = organisation_rows(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") == 1


def test_folders_of_files(spark, scratch):
    for name, body in (("fp7/x1.xml", GOLDEN), ("fp7/x2.xml", TRUNCATED), ("h2020/x1.xml", NO_TYPE), ("bad/x3.xml", TRUNCATED)):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(body)
    folders = {source: f"{scratch}/{source}" for source in ("fp7", "h2020")}
    found = import_xml_folders(spark, folders, f"{scratch}/out")
    assert Counter((r.source, r.handle) for r in found["rows"].collect()) == {("fp7", "x1.xml"): 3, ("h2020", "x1.xml"): 1}
    assert [tuple(r) for r in found["rejects"].collect()] == [("x2.xml", "fp7")]
    nothing = import_xml_folders(spark, {"fp7": f"{scratch}/bad"}, f"{scratch}/none")
    assert nothing["rows"].schema == found["rows"].schema
    assert (nothing["rows"].count(), nothing["rejects"].count()) == (0, 1)


def test_small_files_share_tasks(spark, scratch):
    for i in range(800):
        with open(f"{scratch}/{i}.xml", "w", encoding="utf-8") as f:
            f.write(f"<project>{i} é</project>")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    # As if there were many more files: each is a share of its own.
    spark.conf.set(setting, "1b")
    try:
        docs = read_xml_folder(spark, scratch, "fp7")
        assert docs.rdd.getNumPartitions() == max(800 // 16, 2 * spark.sparkContext.defaultParallelism)
        want = {(f"{i}.xml", "fp7", f"<project>{i} é</project>") for i in range(800)}
        assert {tuple(r) for r in docs.collect()} == want
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_documents_match_brute_force(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    docs = pq.read_table(f"{data_dir}/project_docs.parquet").to_pylist()
    want_rows, want_rejects = brute_force([(d["file_name"], d["source"], d["body"]) for d in docs])
    got_rows = batch.import_project_xml(spark, data_dir).collect()
    got_rejects = batch.xml_rejected_documents(spark, data_dir).collect()
    assert sorted(map(tuple, got_rejects)) == sorted(want_rejects)
    assert rows_bag(got_rows) == rows_bag(want_rows)
    fields = batch.xml_project_fields(spark, data_dir).collect()
    assert len(fields) + len(got_rejects) == len(docs)


def test_first_n_files_takes_first_names_per_source(spark, sf_small):
    rows = batch.first_n_files(spark, sf_small, n=5)
    docs = pq.read_table(f"{sf_small}/project_docs.parquet").to_pylist()
    chosen = set()
    for src in {d["source"] for d in docs}:
        chosen |= set(sorted(d["file_name"] for d in docs if d["source"] == src)[:5])
    want, _ = brute_force([(d["file_name"], d["source"], d["body"]) for d in docs if d["file_name"] in chosen])
    assert rows_bag(rows.collect()) == rows_bag(want)


def test_country_levels_follow_first_appearance(spark, sf_small):
    docs = sorted(pq.read_table(f"{sf_small}/project_docs.parquet").to_pylist(), key=lambda d: (d["source"], d["file_name"]))
    order = []
    for d in docs:
        for r in expected_rows(d["file_name"], d["source"], d["body"]) or []:
            if r[11] is not None and r[11] not in order:
                order.append(r[11])
    got = {r.level: r.code for r in batch.country_levels_first_seen(spark, sf_small).collect()}
    assert got == {c: i + 1 for i, c in enumerate(order)}


def test_xml_reports_by_brute_force(spark, sf_small):
    docs = pq.read_table(f"{sf_small}/project_docs.parquet").to_pylist()
    rows, _ = brute_force([(d["file_name"], d["source"], d["body"]) for d in docs])
    org = Counter(r[9] for r in rows).most_common(1)[0][0]
    xml_rows = batch.import_project_xml(spark, sf_small)
    from grantscope.operators import reports

    assert reports.organisation_participations(xml_rows, org).first().n == sum(r[9] == org for r in rows)
    per_project = Counter(r[2] for r in rows)
    assert reports.consortium_rows(xml_rows, org).first().n == sum(per_project[r[2]] for r in rows if r[9] == org)
    coord = Counter(r[2] for r in rows if r[13] == "Y")
    assert {(r.rcn, r.n) for r in batch.multi_coordinator_xml(spark, sf_small).collect()} == {(k, v) for k, v in coord.items() if v > 1}
    zero = {r[2] for r in rows if r[13] == "Y" and r[12] == 0}
    assert batch.unfunded_coordinator_projects(spark, sf_small).count() == sum(r[2] in zero for r in rows)
    missing = {r[2] for r in rows if r[12] is None}
    want = Counter(r[12] for r in rows if r[2] in missing)
    got = {r.part_contr: r.n for r in batch.amounts_beside_missing(spark, sf_small).collect()}
    assert got == dict(want)
