"""Spelling variants against a version that tries every edit of every word."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from grantscope.llm import spelling
from grantscope.llm.spelling import letter_runs, spelling_variants


def edits(word, alphabet):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in alphabet)


def slow_variants(words, min_length=6, min_count=5, dominance=5):
    known = {w: n for w, n in Counter(words).items() if w and n >= min_count and len(w) >= min_length}
    alphabet, out = set("".join(known)), {}
    for word, n in known.items():
        near = {e for e in edits(word, alphabet) if e in known and e != word}
        best = min(near, key=lambda x: (-known[x], x), default=None)
        form = best if best and known[best] >= dominance * n else None
        out[word] = [form, word, n, len(near), known.get(form)]
    for word in out:
        while out[out[word][1]][0]:
            out[word][1] = out[out[word][1]][0]
    return out


def found(words):
    return {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling_variants(words).collect()}


@pytest.mark.parametrize("slice_blocks", [spelling.SLICE_BLOCKS, 7])
def test_variants(spark, monkeypatch, slice_blocks):
    monkeypatch.setattr(spelling, "SLICE_BLOCKS", slice_blocks)
    chance = random.Random(4)
    words = ["".join(chance.choices("abé", k=chance.randint(4, 9))) for _ in range(900)]
    words = [w for w in words for _ in range(chance.choice([1, 5, 6, 30, 200]))]
    # Chains of forms, ties, doubled letters, and a very long word; all are made up.
    for word, n in {"colour": 4000, "color": 9000, "colours": 700, "colourss": 100, "colourrss": 10,
                    "harbor": 50, "harbar": 50, "harbxr": 10, "x" * 3000: 5, "x" * 2999: 30}.items():
        words += [word] * n
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    got = found(table)
    assert got == slow_variants(words)
    assert got["colourrss"][1] == "colour" and got["harbxr"][0] == "harbar" and got["x" * 3000][4] == 30


def test_words_of_documents(spark):
    texts = [None, "", "1 + 2", "Ärger ÀB×c, DON'T\nxÿz_É"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").selectExpr("*", "'w' AS word")
    assert [(r.doc_id, r.word) for r in letter_runs(docs).collect()] == [
        (3, "Ärger"), (3, "Àb×c"), (3, "don"), (3, "t"), (3, "xÿz"), (3, "É"),
    ]


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert found(empty) == {}
    assert found(spark.createDataFrame([("lonely",)] * 5, "word string")) == {"lonely": [None, "lonely", 5, 0, None]}
