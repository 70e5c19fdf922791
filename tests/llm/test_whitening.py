"""Whitened vectors against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from grantscope.llm.whitening import principal_components, whiten

COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def table(spark, rows):
    # A column that clashes with one of the result's.
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, component string")


def check(spark, usable, rest, components):
    found = whiten(table(spark, [*usable, *rest]), components).toPandas()
    x = np.array([v for _, v in usable], dtype=np.float32).astype(float)
    x = np.floor(64 * x)
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == n * components
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    for i, (_, v) in enumerate(usable):
        rows = found[found["vec_id"] == i].sort_values("component")
        assert rows["component"].tolist() == list(range(1, components + 1))
        assert set(rows["deviation"]) == {sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))}
        want = (centred[i] @ vectors / np.sqrt(values))[::-1][:components]
        assert np.allclose(np.abs(rows["whitened"].astype(float)), np.abs(want), atol=1e-8)
        assert np.allclose(rows["explained"].astype(float), (values / values.sum())[::-1][:components])


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    usable = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(60, 12)) * np.linspace(1, 4, 12) + 900)]
    usable += [(60 + i, usable[0][1]) for i in range(20)]
    odd = [None, [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] * 12]
    check(spark, usable, [(100 + i, v) for i, v in enumerate(odd)], components=5)


def test_tables_without_components(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        found = whiten(table(spark, rows))
        assert found.columns == COLUMNS and found.count() == 0
    shorter = whiten(table(spark, [(1, [1.0, 1.0]), (2, [1.0])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in shorter) == [(1, 1, 1.0), (2, 1, 1.0)]


@pytest.mark.parametrize("case", ["spread", "equal", "flat", "steep"])
def test_components_of_difficult_matrices(case):
    random = np.random.default_rng(5)
    x = {
        "spread": random.normal(size=(400, 40)) * 0.9 ** np.arange(40),
        "equal": np.eye(40).repeat(3, axis=0),
        "flat": random.normal(size=(400, 3)) @ random.normal(size=(3, 40)),
        "steep": random.normal(size=(400, 40)) * 10.0 ** -np.linspace(0, 5, 40),
    }[case]
    x = x - x.mean(axis=0)
    values = np.linalg.eigvalsh(x.T @ x / len(x))[::-1]
    found = principal_components(lambda left, right: (x @ left).T @ (x @ right) / len(x), 40, 20)
    assert len(found.deviations) == (3 if case == "flat" else 20)
    assert np.allclose(found.deviations**2 / values[: len(found.deviations)], 1, atol=1e-10)
    assert np.allclose(found.directions.T @ found.directions, np.eye(len(found.deviations)), atol=1e-12)
    spread = (x @ found.directions / found.deviations).T @ (x @ found.directions / found.deviations) / len(x)
    assert np.allclose(spread, np.eye(len(spread)), atol=1e-9)
