"""Continued consortia and suggested partners on made-up networks, against plain loops over all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from grantscope.operators.partnerships import continued_consortia, partner_suggestions

SCHEMA = "framework string, proj_rcn long, part_id long, role string, d_uni_acro string"


def made_up_rows(seed):
    """Projects drawn from a few teams; organisation 0 joins most, and every row may be repeated."""
    chance = random.Random(seed)
    teams = [chance.sample(range(1, 40), chance.randint(1, 7)) for _ in range(12)]
    rows = []
    for project in range(150):
        team = {*chance.choice(teams)} | ({0} if chance.random() < 0.7 else set())
        team -= {chance.choice([*team])} if chance.random() < 0.5 else set()
        for org in [*team, *([None] if chance.random() < 0.1 else [])]:
            member = {3: "A", 4: "A", 5: "B", 0: "C"}.get(org)
            row = (("FP7", "H2020")[project % 2], project, org, chance.choice(["coordinator", "participant", None]), member)
            rows += [row] * chance.randint(1, 2)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_continued_consortia(spark, seed):
    rows = made_up_rows(seed)
    teams, leads = defaultdict(set), defaultdict(set)
    for framework, project, org, role, _ in rows:
        if org is not None:
            teams[framework, project].add(org)
            if role == "coordinator":
                leads[framework, project].add(org)
    want = set()
    for a, x in teams.items():
        for b, y in teams.items():
            if a[0] == "FP7" and b[0] == "H2020" and len(x & y) >= 2 and 2 * len(x & y) >= len(x | y):
                want.add((a[1], b[1], len(x & y), len(x & y) / len(x | y), bool(leads[a] & leads[b])))
    found = continued_consortia(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(want) > 50 and {tuple(r) for r in found} == want


def test_compared_consortia_are_not_joined_again(spark):
    found = continued_consortia(spark.createDataFrame(made_up_rows(1), SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_partner_suggestions(spark, seed):
    rows = made_up_rows(seed)
    projects, own, linked = defaultdict(set), defaultdict(set), defaultdict(set)
    for _, project, org, _, member in rows:
        if org is not None:
            projects[project].add(org)
            if member:
                own[member].add(org)
    for team in projects.values():
        for org in team:
            linked[org] |= team - {org}
    want = set()
    for member, ids in own.items():
        partners = set().union(*(linked[i] for i in ids)) - ids
        common = {org: len(linked[org] & partners) for org in linked.keys() - ids - partners}
        best = sorted((-n, org) for org, n in common.items() if n)[:10]
        want |= {(member, rank, org, -n) for rank, (n, org) in enumerate(best, 1)}
    found = partner_suggestions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_no_projects(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert continued_consortia(nothing).count() == partner_suggestions(nothing).count() == 0
