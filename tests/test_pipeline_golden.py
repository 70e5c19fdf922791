"""The cleaning pipeline and cohort reports on a small export with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from grantscope.operators import building, quality, reports
from grantscope.sources.exports import typed_participants, typed_projects
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    projects = typed_projects(golden.proj_export(spark))
    parts = typed_participants(golden.org_export(spark))
    raw = building.build_raw(projects, parts)
    active = building.build_active(projects, parts)
    curated = building.curate(active, golden.cohort(spark))
    return {"projects": projects, "parts": parts, "raw": raw, "active": active, "curated": curated}


def _by_member(df, value):
    return {(r.framework, r.d_uni_acro): r[value] for r in df.collect()}


def test_row_counts(tables):
    assert (tables["raw"].count(), tables["active"].count(), tables["curated"].count()) == (19, 16, 15)


def test_multi_coordinator_audit(tables):
    assert [tuple(r) for r in quality.multi_coordinator_projects(tables["raw"]).collect()] == [(1, 2), (11, 2)]
    assert quality.multi_coordinator_projects(tables["active"]).count() == 0


def test_country_repair_and_status_recode(tables):
    got = {r.part_id: r.country for r in tables["curated"].select("part_id", "country").distinct().collect()}
    assert (got[8], got[9], got[10], got[7]) == ("NA", "MK", "MK", "NL")
    assert {r.status for r in tables["curated"].collect()} == {"SIGNED", "CLOSED"}
    assert {r.city for r in tables["curated"].filter("part_id = 9").collect()} == {"skopje"}


def test_cohort_reports(tables):
    c = tables["curated"]
    assert _by_member(reports.cohort_coordinators(c), "n") == {("FP7", "EUR"): 1, ("FP7", "WUR"): 1, ("H2020", "TU"): 1, ("H2020", "WUR"): 2}
    assert _by_member(reports.cohort_participations(c), "n") == {
        ("FP7", "EUR"): 1, ("FP7", "UU"): 1, ("FP7", "WUR"): 1, ("H2020", "TU"): 1, ("H2020", "TUD"): 2, ("H2020", "TUe"): 1, ("H2020", "WUR"): 5}
    assert _by_member(reports.cohort_funding(c), "total_contr") == {
        ("FP7", "EUR"): Decimal("100.50"), ("FP7", "UU"): Decimal("1200.00"), ("FP7", "WUR"): Decimal("300.00"),
        ("H2020", "TU"): Decimal("500.00"), ("H2020", "TUD"): Decimal("10.00"), ("H2020", "TUe"): None, ("H2020", "WUR"): Decimal("250.00")}


def test_proxy_reports(tables):
    c = tables["curated"]
    assert sorted(r.proj_rcn for r in reports.proxy_projects(c, golden.ANCHORS).collect()) == [1, 11]
    assert _by_member(reports.proxy_participations(c, golden.ANCHORS), "n") == {
        ("FP7", "EUR"): 1, ("FP7", "UU"): 1, ("H2020", "TU"): 1, ("H2020", "TUe"): 1, ("H2020", "WUR"): 2}
    assert _by_member(reports.proxy_funding(c, golden.ANCHORS), "total_contr") == {
        ("FP7", "EUR"): Decimal("100.50"), ("FP7", "UU"): Decimal("1200.00"), ("H2020", "TU"): Decimal("500.00"),
        ("H2020", "TUe"): None, ("H2020", "WUR"): Decimal("100.00")}
    r2 = _by_member(reports.cohort_participations(c), "n")
    for key, n in _by_member(reports.proxy_participations(c, golden.ANCHORS), "n").items():
        assert n <= r2[key]


def test_merged_cohort_counts_an_institution_once(spark, tables):
    got = _by_member(reports.cohort_participations_merged(tables["curated"], golden.aliases(spark)), "n")
    assert got[("H2020", "WUR")] == 3
    assert got[("H2020", "TUD")] == 1


def test_null_profile_scans_once(tables):
    from grantscope.operators.relational import null_profile

    prof = null_profile(tables["active"])
    scans = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Scan")
    assert scans(prof) == scans(tables["active"])
    got = {r.column_name: r.n_null for r in prof.collect()}
    assert got["ec_contr"] == 2 and got["part_id"] == 1 and got["city"] == 2
