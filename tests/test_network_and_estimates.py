"""Network, estimate and matching jobs against brute-force computations on the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.operators import analytics, matching, network
from grantscope.plans import batch, inputs


@pytest.fixture(scope="module")
def curated_rows(spark, sf_small):
    return batch.curate_participations(spark, sf_small).collect()


def _memberships(rows):
    m = defaultdict(set)
    for r in rows:
        if r.part_id is not None:
            m[r.proj_rcn].add(r.part_id)
    return m


def test_components_equal_union_find(spark, sf_small, curated_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in curated_rows:
        parent.setdefault(r.part_id, r.part_id)
    for members in _memberships(curated_rows).values():
        ms = sorted(members)
        for o in ms[1:]:
            a, b = find(ms[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.part_id: (r.component, r.component_size) for r in batch.collaboration_components(spark, sf_small).collect()}
    assert got == want


def test_components_split_into_pieces(spark):
    # Made-up memberships: two separate groups and one organisation alone.
    rows = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, 30)]
    df = spark.createDataFrame(rows, "proj_rcn bigint, part_id bigint")
    got = {r.part_id: (r.component, r.component_size) for r in network.connected_components(df).collect()}
    assert got == {10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 2), 21: (20, 2), 30: (30, 1)}


def _dense_pagerank(members_by_project, verts):
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for members in members_by_project.values():
        ms = sorted(members)
        for i, a in enumerate(ms):
            for b in ms[i + 1:]:
                w[idx[a], idx[b]] += 1
                w[idx[b], idx[a]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (w.T @ share + dangling / n)
        if np.max(np.abs(new - r) / new) < 1e-13:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in verts}


def test_pagerank_equals_dense_power_iteration(spark, sf_small, curated_rows):
    verts = sorted({r.part_id for r in curated_rows})
    want = _dense_pagerank(_memberships(curated_rows), verts)
    got = {row.part_id: row.rank for row in batch.collaboration_pagerank(spark, sf_small).collect()}
    assert set(got) == set(verts)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in verts:
        assert math.isclose(got[v], want[v], rel_tol=1e-5)


def _skewed_memberships(spark):
    # Made-up memberships with hot keys: organisation 1 is in every project, project 0 holds
    # half of all organisations, two organisations share only a project of their own, and
    # organisation 999 is alone in its project.
    rows = [(p, 1) for p in range(40)]
    rows += [(0, org) for org in range(2, 60)]
    rows += [(p, 100 + p) for p in range(1, 40)] + [(p, 100 + (p + 7) % 40) for p in range(1, 40)]
    rows += [(50, 500), (50, 501), (51, 999), (0, 1)]
    members = defaultdict(set)
    for p, org in rows:
        members[p].add(org)
    return spark.createDataFrame(rows, "proj_rcn bigint, part_id bigint"), members


@pytest.fixture()
def low_skew_factor(spark):
    # A factor of 1 makes any key above one bucket's even share hot, so the small made-up
    # graph takes the hot-key path.
    name = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    yield
    spark.conf.set(name, before)


def test_network_jobs_with_hot_keys_equal_brute_force(spark, low_skew_factor):
    df, members = _skewed_memberships(spark)
    verts = sorted({v for ms in members.values() for v in ms})
    want = _dense_pagerank(members, verts)
    got = {r.part_id: r.rank for r in network.weighted_pagerank(df).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert math.isclose(got[v], want[v], rel_tol=1e-5)
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for ms in members.values():
        ms = sorted(ms)
        for b in ms[1:]:
            ra, rb = find(ms[0]), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    sizes = defaultdict(int)
    for v in verts:
        sizes[find(v)] += 1
    comps = {r.part_id: (r.component, r.component_size) for r in network.connected_components(df).collect()}
    assert comps == {v: (find(v), sizes[find(v)]) for v in verts}


def test_hot_keys_are_stored_apart(spark):
    from grantscope.session import BucketedTables

    df, _ = _skewed_memberships(spark)
    tables = BucketedTables(spark, "hot-key-test")
    try:
        stored = network._StoredMemberships(tables, df, df.count(), "part_id", "proj_rcn", "by-organisation", factor=1.0)
        assert {r.part_id for r in stored.hot_ids.collect()} == {1}
        # The made-up rows hold organisation 1 in project 0 twice; storing keeps every row.
        assert stored.hot.count() == 41 and stored.cold.count() == df.count() - 41
    finally:
        tables.drop()


def test_distinct_estimate_close_and_exact_when_small(spark, sf_small, curated_rows):
    exact = defaultdict(set)
    for r in curated_rows:
        exact[r.country].add(r.part_id)
    got = {r.country: r.n_orgs_est for r in batch.approx_distinct_orgs_by_country(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        if len(ids) <= 100:
            assert got[k] == len(ids)
        else:
            assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_distinct_estimate_on_large_group(spark):
    df = spark.range(0, 200_000).select(F.lit("XX").alias("country"), (F.col("id") * 7919).alias("part_id"))
    est = analytics.approx_distinct_orgs_by_country(df).first().n_orgs_est
    assert abs(est - 200_000) <= 0.05 * 200_000


def test_quantiles_within_rank_tolerance(spark, sf_small, curated_rows):
    groups = defaultdict(list)
    for r in curated_rows:
        if r.ec_contr is not None:
            groups[(r.framework, r.role)].append(r.ec_contr)
    for row in batch.approx_contribution_quantiles(spark, sf_small).collect():
        values = sorted(groups[(row.framework, row.role)])
        n = len(values)
        assert row.n_values == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_activity_model_beats_majority_on_held_out_names(spark, sf_small):
    parts = inputs.participants(spark, sf_small).filter(F.col("activity_type").isNotNull() & F.col("name").isNotNull())
    names = parts.select("name", "activity_type").distinct()
    held = names.filter(F.abs(F.xxhash64("name")) % 5 == 0)
    train = parts.join(held.select("name"), "name", "left_anti")
    gains, classes = matching.train_activity_model(train)
    pred = matching.predict_activity(held, gains, classes).join(held, "name")
    rows = pred.collect()
    accuracy = sum(r.predicted_activity_type == r.activity_type for r in rows) / len(rows)
    majority = max(classes, key=lambda c: c["n_docs"])["cls"]
    baseline = sum(r.activity_type == majority for r in rows) / len(rows)
    assert accuracy > baseline


def test_activity_fill_keeps_every_row(spark, sf_small):
    filled = batch.activity_type_fill(spark, sf_small)
    parts = batch.load_participants(spark, sf_small)
    assert filled.count() == parts.count()
    assert filled.filter("activity_type_predicted").count() == parts.filter("activity_type IS NULL AND name IS NOT NULL").count()
    kept = filled.filter("NOT activity_type_predicted").drop("activity_type_predicted")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        map(tuple, parts.filter("activity_type IS NOT NULL OR name IS NULL").collect()), key=repr)


def test_crosswalk_by_brute_force(spark, sf_small):
    from grantscope.functions.names import name_key

    xml = batch.import_project_xml(spark, sf_small).select(
        F.col("rcn").try_cast("bigint").alias("p"), "part_rcn", name_key("part_legal_name").alias("k")).collect()
    csv = inputs.participants(spark, sf_small).select(F.col("proj_rcn").alias("p"), "part_id", name_key("name").alias("k")).collect()
    by_key = defaultdict(set)
    for r in csv:
        if r.part_id is not None and r.k is not None:
            by_key[(r.p, r.k)].add(r.part_id)
    pairs, projects = defaultdict(set), defaultdict(set)
    for r in xml:
        if r.part_rcn is None or r.p is None or r.k is None:
            continue
        projects[r.part_rcn].add(r.p)
        for oid in by_key.get((r.p, r.k), ()):
            pairs[(r.part_rcn, oid)].add(r.p)
    best = {}
    for (x, oid), ps in pairs.items():
        cand = (len(ps), -oid)
        if x not in best or cand > best[x]:
            best[x] = cand
    want = {x: (-b[1], b[0], len(projects[x])) for x, b in best.items()}
    got = {r.part_rcn: (r.org_id, r.n_projects, r.n_xml_projects) for r in batch.xml_csv_org_crosswalk(spark, sf_small).collect()}
    assert got == want


def test_components_of_unlinked_and_empty_tables_and_long_chains(spark):
    schema = "proj_rcn long, part_id long"
    run = lambda rows: {r.part_id: (r.component, r.component_size)
                        for r in network.connected_components(spark.createDataFrame(rows, schema)).collect()}
    assert run([]) == {}
    assert run([(1, 5), (2, 6), (2, None)]) == {5: (5, 1), 6: (6, 1)}
    chain = [(p, p + side) for p in range(400) for side in (0, 1)]
    assert run(chain) == {i: (0, 401) for i in range(401)}


def test_ranks_without_links_and_an_iteration_limit(spark):
    schema = "proj_rcn long, part_id long"
    alone = spark.createDataFrame([(1, 5), (2, 6)], schema)
    assert [round(r.rank, 6) for r in network.weighted_pagerank(alone).collect()] == [0.5, 0.5]
    path = spark.createDataFrame([(p, p + i) for p in range(9) for i in (0, 1)], schema)
    with pytest.raises(RuntimeError):
        network.weighted_pagerank(path, max_iterations=1)


def test_groups_of_a_hundred_are_counted_exactly(spark):
    rows = spark.range(300_000).selectExpr("string(id div 100) AS country", "id * 7919 AS part_id")
    assert analytics.approx_distinct_orgs_by_country(rows).where("n_orgs_est <> 100").count() == 0
