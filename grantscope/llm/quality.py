"""Graded text quality by ordinal cumulative-link regression on hashed words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from grantscope.llm.samples import bounded_sample

BUCKETS = 1 << 18
# Buckets seen in fewer sampled documents get no weight.
MIN_DOCUMENTS = 10


@lru_cache(maxsize=200_000)
def _traits(word: str) -> tuple[int, bool, bool]:
    """The word's hash bucket, and whether it is in capitals or holds signs besides punctuation."""
    plain = word.strip(".,;:!?\"'()")
    return crc32(plain.lower().encode()) % BUCKETS, word.isupper(), len(word) > len(plain) + 1 or not plain.isalnum()


def features(text: str) -> np.ndarray:
    """The hash buckets of a text's words, and of how it is written.

    Besides each word in lower case there are signs of junk: which share of the words is in
    capitals, holds symbols or is the commonest word, each in tenths.
    """
    words = Counter(text.split())
    total = max(1, words.total())
    buckets, capitals, symbols = set(), 0, 0
    for word, times in words.items():
        bucket, in_capitals, has_symbols = _traits(word)
        buckets.add(bucket)
        capitals += times * in_capitals
        symbols += times * has_symbols
    style = {"capitals": capitals, "symbols": symbols, "repeats": max(words.values(), default=0)}
    buckets.update(crc32(f"<{name} {10 * n // total}>".encode()) % BUCKETS for name, n in style.items())
    return np.fromiter(buckets, dtype=np.int64, count=len(buckets))


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), with one score for all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """The probabilities of a grade above 0, above 1, and so on."""
        score = self.weights[features(text)].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def train(rated: DataFrame, max_docs: int = 10_000, rounds: int = 200) -> OrdinalModel | None:
    """Fit on at most ``max_docs`` rows of ``rated(doc_id, text, grade)``, grades from 0 upwards.

    Features are made on the executors; the bounded sample's bucket numbers are fitted in one
    place.  Rows without text or grade are ignored.  None if fewer than two grades are left.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "buckets": batch["text"].map(features)})

    usable = rated.select("doc_id", "text", "grade").where("text IS NOT NULL AND grade IS NOT NULL")
    sample = bounded_sample(usable, "doc_id", max_docs).mapInPandas(rows, "grade int, buckets array<int>").toPandas()
    if sample["grade"].nunique() < 2:
        return None
    return fit(sample["buckets"].tolist(), sample["grade"].to_numpy(), rounds)


def fit(buckets: list[np.ndarray], grades: np.ndarray, rounds: int) -> OrdinalModel:
    """Maximise the penalised likelihood by gradient steps with momentum (Adam)."""
    doc = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    bucket = np.concatenate(buckets)
    frequent = np.bincount(bucket, minlength=BUCKETS)[bucket] >= MIN_DOCUMENTS
    used, column = np.unique(bucket[frequent], return_inverse=True)
    doc = doc[frequent]
    above = grades[:, None] > np.arange(grades.max())[None, :]
    # One logit per threshold; equal weights keep the tails ordered as the thresholds are.
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    params = np.concatenate([np.zeros(len(used)), np.log((1 - share) / share)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        score = np.bincount(doc, weights=params[column], minlength=len(grades))
        miss = 1 / (1 + np.exp(np.clip(params[len(used):] - score[:, None], -50, 50))) - above
        pull = np.bincount(column, weights=miss.sum(axis=1)[doc], minlength=len(used))
        slope = np.concatenate([pull + params[: len(used)], -miss.sum(axis=0)]) / len(grades)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        params -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = params[: len(used)]
    return OrdinalModel(weights, np.maximum.accumulate(params[len(used):]))


def grade(docs: DataFrame, model: OrdinalModel | None, keep_above: int = 1) -> DataFrame:
    """Rate ``docs(doc_id, text)``: ``doc_id``, ``expected_grade``, ``tails`` and ``kept``.

    ``tails`` holds the probabilities of a grade above 0, above 1, and so on; their sum is the
    expected grade.  A document is ``kept`` if a grade above ``keep_above`` is likelier than not.
    A null text counts as empty.  Without a model the ratings are null and everything is kept.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = [None if model is None else model.tails(text or "") for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "expected_grade": [None if t is None else float(t.sum()) for t in tails],
                "tails": tails,
                "kept": [t is None or bool(t[min(keep_above, len(t) - 1)] >= 0.5) for t in tails],
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, expected_grade double, tails array<double>, kept boolean"
    )
