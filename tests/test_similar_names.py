"""Similar names found by their rare words against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from grantscope.operators.similar_names import alias_precision, similar_classes

WORDS = ["UNIVERSITY", "OF", "INSTITUTE", "NORTH", "BIO", "LAB", "É", "7"]


@pytest.mark.parametrize("at_least", [Fraction(1, 2), Fraction(4, 5)])
def test_every_similar_pair_once(spark, at_least):
    chance = random.Random(6)
    sets = {(chance.choice("AB"), chance.choice("xy"), tuple(sorted(chance.sample(WORDS, chance.randint(1, 8))))) for _ in range(400)}
    rows = [(i, *s) for i, s in enumerate(sorted(sets))]
    found = similar_classes(spark.createDataFrame(rows, "class_id long, country string, town string, words array<string>"), at_least)
    want = Counter()
    for a, *town_a, x in rows:
        for b, *town_b, y in rows[a + 1 :]:
            common, total = len({*x} & {*y}), len({*x, *y})
            if town_a == town_b and Fraction(common, total) >= at_least:
                want[frozenset((a, b)), common, total] += 1
    assert Counter((frozenset((r.a, r.b)), r.common, r.total) for r in found.collect()) == want


def test_one_name_held_by_many(spark):
    # A made-up town: its pairs are counted, not listed.
    register = spark.range(100_000).selectExpr("id AS org_id", "'Town of X' AS legal_name", "'NL' AS country", "' TOWN' AS city")
    odd = spark.createDataFrame(
        [(-1, "x,town", "NL", "Town "), (-2, None, "NL", "town"), (-3, "--", "NL", "town"), (-4, "Town of X", None, "town"), (-5, "Town of X", "NL", None)],
        "org_id long, legal_name string, country string, city string",
    )
    checked = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (-1, 1)], "org_id long, canonical_id long")
    found = alias_precision(register.union(odd), checked).orderBy("level").collect()
    assert [tuple(r) for r in found] == [(6, 100_000, 3, 2, 2 / 3), (10, 100_000 * 99_999 // 2, 3, 1, 1 / 3)]
    assert alias_precision(register.limit(0), checked).count() == 0
