"""Text statistics against a plain version; learned rules on ratings kept out of the fit."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from grantscope.llm.quality_rules import COUNTS, TRAITS, describe, fit, judge, train
from grantscope.sources.tables import read_table

ODD = [
    "", " \n\t ", "a", "a b", "a b c a b c a b c", "x " * 5000, "a\n\na \n a\na\n", "\x85 word\xa0word \x1c\n\x85 word\xa0word \x1c",
    "é # $$ | <b>&amp;</b> %*", "one two three four one two three\r\none two three four one two three\r\n",
]


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_counts(spark, sf_small):
    texts = [r.text or "" for r in read_table(spark, sf_small, "documents").collect()]
    for text in [*texts, *ODD]:
        assert describe(text)[0] == slow_counts(text)


def test_rules_on_ratings_kept_out_of_the_fit(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").where("text IS NOT NULL").select("doc_id", "text")
    rated = docs.join(read_table(spark, sf_small, "labels"), "doc_id").withColumnRenamed("quality", "good")
    found = judge(docs, train(rated.where("doc_id % 2 = 0"))).toPandas()
    held_out = found.merge(rated.where("doc_id % 2 = 1 AND good IS NOT NULL").select("doc_id", "good").toPandas(), on="doc_id", suffixes=("_found", ""))
    held_out = held_out[~held_out["base_failed"]]
    assert len(held_out) > 20 and ((held_out["good_found"] >= 0.5) == (held_out["good"] == 1)).mean() > 0.9


def test_chosen_traits_only_lower_the_verdict():
    random = np.random.default_rng(2)
    traits = random.random((3000, len(TRAITS)))
    # Made up so that the data contradict the rule in places.
    good = (np.sin(9 * traits[:, 2]) + traits[:, 0] - traits[:, 4] + random.normal(size=3000) / 4 > 0).astype(float)
    directions = list(TRAITS.values())
    model = fit(traits, good, directions)
    assert ((model.probability(traits) > 0.5) == good).mean() > 0.7
    for trait, direction in enumerate(directions):
        grid = traits[:200].repeat(40, axis=0)
        grid[:, trait] = np.tile(np.linspace(-0.1, 1.1, 40), 200)
        steps = np.diff(model.probability(grid).reshape(200, 40), axis=1)
        if direction:
            assert (direction * steps >= -1e-12).all()
    assert (np.diff(fit(traits, good, [0] * len(TRAITS)).probability(grid)) > 0).any()


@pytest.mark.parametrize("good", [None, 1])
def test_without_ratings_only_the_base_rules_hold(spark, good):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, good), (2, long, good), (2, long, good), (None, "a b " * 40, good), (4, long[:200], good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int").selectExpr("*", "'x' AS kept")
    assert train(docs) is None
    found = judge(docs, None)
    assert found.columns == ["doc_id", *COUNTS, "base_failed", "good", "kept"]
    assert [(r.doc_id, r.n_words, r.kept, r.good) for r in found.collect()] == [
        (1, 0, False, None), (2, 60, True, None), (2, 60, True, None), (None, 80, False, None), (4, 30, False, None),
    ]
    assert judge(docs.limit(0), None).count() == 0


def test_all_trees_score_as_one_walk_each():
    random = np.random.default_rng(8)
    traits = random.random((500, len(TRAITS)))
    model = fit(traits, (traits[:, 0] > traits[:, 1]).astype(float), [0] * len(TRAITS), trees=7, depth=3)

    def walk(row):
        score = model.start
        for tree in range(7):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[model.trait[tree, node]] > model.threshold[tree, node] else 1)
            score += model.value[tree, node]
        return 1 / (1 + np.exp(-score))

    assert np.allclose(model.probability(traits), [walk(row) for row in traits])
