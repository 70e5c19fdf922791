"""Rules for text quality: boosted trees over counts that describe how a document is written."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from grantscope.llm.samples import bounded_sample

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees look at, each with the direction its growth may move the verdict: -1 only down.
TRAITS = {
    "words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1,
    "capitals": 0, "digits": 0, "marks": 0, "commonest word": -1, "different words": 0,
}
SPACES = list(b" \t\n\v\f\r")
SYMBOLS = list(b"#*$%&|<>")
MARKS = list(b"!?.,;:\"'()-/")
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAVES_ROWS = 20
PENALTY = 1.0


def describe(text: str) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` of a whole text and its ``TRAITS``.

    Bytes suffice for both: only ASCII white space parts words.
    """
    data = text.encode()
    signs = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = data.split()
    chars = int(signs.sum() - signs[0x80:0xC0].sum() - signs[SPACES].sum())
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    known = {word: i for i, word in enumerate(set(words))}
    ids = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
    symbols, duplicates, repeated = int(signs[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(ids)
    n, letters = max(1, len(words)), max(1, chars)
    commonest = np.bincount(ids).max(initial=0)
    traits = [
        np.log1p(len(words)), chars / n, symbols / letters, duplicates / max(1, len(lines)), repeated / n,
        signs[65:91].sum() / letters, signs[48:58].sum() / letters, signs[MARKS].sum() / letters,
        commonest / n, len(known) / n,
    ]
    return [len(words), chars, symbols, duplicates, repeated], traits


def repeated_words(ids: np.ndarray, window: int = 3) -> int:
    """How many words stand in a window of three that the text holds twice or more."""
    runs = ids
    for i in range(1, window):
        if len(ids) < window:
            return 0
        # Number the different runs anew each time, so that pairs of numbers fit one integer.
        runs = np.unique(runs[: len(ids) - i] * (len(ids) + 1) + ids[i:], return_inverse=True)[1]
    repeats = np.bincount(runs)[runs] > 1
    inside = np.zeros(len(ids), dtype=bool)
    for i in range(window):
        inside[i : i + len(repeats)] |= repeats
    return int(inside.sum())


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays of nodes, one row for each tree.

    The children of node i are 2i + 1, if the trait is at most the threshold, and 2i + 2.  A node
    that needs no split has an infinite threshold.
    """

    trait: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, traits: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of ``traits``, all trees at once."""
        tree = np.arange(len(self.trait))
        row = np.arange(len(traits))[:, None]
        node = np.zeros((len(traits), len(tree)), dtype=np.int64)
        for _ in range(self.value.shape[1].bit_length() - 1):
            node = 2 * node + 1 + (traits[row, self.trait[tree, node]] > self.threshold[tree, node])
        score = self.start + self.value[tree, node].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fit(traits: np.ndarray, good: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Boost trees for the log-odds of ``good``, splitting at up to 63 quantiles of each trait.

    A trait with direction -1 (or 1) never raises (or lowers) the result as it grows: a split that
    would is not taken, and what lies below a split stays on its side of the middle.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 65)[1:-1])) for column in traits.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, traits.T)], axis=1)
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner, nodes = 2**depth - 1, 2 ** (depth + 1) - 1
    model = BoostedTrees(
        np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, nodes)), start
    )
    score = np.full(len(good), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = p - good, p * (1 - p)
        todo = [(0, np.arange(len(good)), -np.inf, np.inf)]
        while todo:
            node, rows, low, high = todo.pop()
            value = np.clip(-slope[rows].sum() / (bend[rows].sum() + PENALTY), low, high)
            model.value[t, node] = rate * value
            if node >= inner:
                score[rows] += rate * value
                continue
            split = _best_split(bins[rows], slope[rows], bend[rows], cuts, directions, low, high)
            if split is None:
                # All rows go left, down to a leaf of the same value.
                todo.append((2 * node + 1, rows, value, value))
                continue
            trait, cut, middle = split
            model.trait[t, node], model.threshold[t, node] = trait, cuts[trait][cut]
            right = bins[rows, trait] > cut
            below, above = (low, high), (low, high)
            if directions[trait]:
                below, above = ((low, middle), (middle, high))[:: directions[trait]]
            todo += [(2 * node + 1, rows[~right], *below), (2 * node + 2, rows[right], *above)]
    return model


def _best_split(bins, slope, bend, cuts, directions, low, high) -> tuple[int, int, float] | None:
    """The trait, the cut and the middle of both sides' values that lower the loss most, if any do."""

    def value(g, h):
        return np.clip(-g / (h + PENALTY), low, high)

    def loss(g, h, v):
        return g * v + (h + PENALTY) * v**2 / 2

    g, h = slope.sum(), bend.sum()
    best, found = loss(g, h, value(g, h)) - 1e-6, None
    for trait, direction in enumerate(directions):
        size = len(cuts[trait]) + 1
        count, gs, hs = (
            np.cumsum(np.bincount(bins[:, trait], weights=w, minlength=size))[:-1] for w in (None, slope, bend)
        )
        if not len(count):
            continue
        left, right = value(gs, hs), value(g - gs, h - hs)
        total = loss(gs, hs, left) + loss(g - gs, h - hs, right)
        allowed = (count >= LEAVES_ROWS) & (len(bins) - count >= LEAVES_ROWS) & (direction * (right - left) >= 0)
        total = np.where(allowed, total, np.inf)
        cut = int(total.argmin())
        if total[cut] < best:
            best, found = total[cut], (trait, cut, float(left[cut] + right[cut]) / 2)
    return found


def train(rated: DataFrame, max_docs: int = 20_000) -> BoostedTrees | None:
    """Fit on at most ``max_docs`` rows of ``rated(doc_id, text, good)``, ``good`` being 0 or 1.

    The executors describe the texts, so only ten numbers a text are fitted in one place.  Rows
    without text or rating are ignored.  None unless both ratings are left.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "traits": [describe(text)[1] for text in batch["text"]]})

    usable = rated.select("doc_id", "text", "good").where("text IS NOT NULL AND good IS NOT NULL")
    sample = bounded_sample(usable, "doc_id", max_docs).mapInPandas(rows, "good double, traits array<double>").toPandas()
    if sample["good"].nunique() < 2:
        return None
    return fit(np.stack(sample["traits"]), sample["good"].to_numpy(), list(TRAITS.values()))


def judge(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Describe and judge ``docs(doc_id, text)``: ``doc_id``, the ``COUNTS``, ``base_failed``, ``good``, ``kept``.

    ``base_failed`` marks texts of fewer than 50 words, and those with more than half of their words
    in repeated windows of three.  ``good`` is the trees' probability of a good text.  A document is
    ``kept`` if it has not failed and is likelier good than not.  A null text counts as empty, so it
    fails.  Without a model ``good`` is null and all that have not failed are kept.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            counts, traits = zip(*(describe(text or "") for text in batch["text"]))
            out = pd.DataFrame(list(counts), columns=COUNTS)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            failed = (out["n_words"] < FEWEST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * out["n_words"])
            good = None if model is None else model.probability(np.array(traits))
            yield out.assign(base_failed=failed, good=good, kept=~failed & (model is None or good >= 0.5))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, {counts}, base_failed boolean, good double, kept boolean"
    )
