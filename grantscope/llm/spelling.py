"""Spelling variants: words one edit apart, found by probing edits against Bloom filters.

Every word is compared with the vocabulary, not with other words.  All its edits are made and looked
up in Bloom filters, which hold 16 bits a word; only what they let through is joined with the
vocabulary itself, which removes their false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.session import stored

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A block of a filter is one 64-bit number, shared by four words on average.
WORDS_PER_BLOCK = 4
# Filters are broadcast in slices of at most this many blocks (16 MB).
SLICE_BLOCKS = 1 << 21
# Hashes are polynomials in this odd number, modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))


def letter_runs(docs: DataFrame) -> DataFrame:
    """The words of whole texts, one row each: ``doc_id`` and ``word``, with A-Z in lower case.

    A null or empty text has none.
    """
    run = F.col("run")
    ascii_only = F.octet_length(run) == F.char_length(run)
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("run")).select(
        "doc_id", F.when(ascii_only, F.lower(run)).otherwise(F.translate(run, CAPITALS, SMALL)).alias("word")
    )


def spelling_variants(
    words: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Group the spellings in ``words(word)``, which has a row for each occurrence.

    The vocabulary is all words of ``min_length`` characters that occur ``min_count`` times.  Two of
    them are near if one inserted, deleted or replaced character parts them.  Returns a row for each:
    ``word``; ``n`` occurrences; ``n_near`` near words; ``form``, the near word of largest n (of
    several, the first in code-point order) if that is ``dominance`` times the word's own n, with
    ``form_n``, else null; and ``root``, the end of the chain of forms, or the word itself.  Null
    words are ignored, and further columns too.
    """
    if dominance < 2:
        raise ValueError("chains of forms end only if each form is more frequent than the last")
    vocabulary = stored(
        words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count),
        "vocabulary",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rank")
    dominated = form_n >= dominance * F.col("n")
    near = stored(
        near.select("word", "n_near", F.when(dominated, F.col("best.near")).alias("form"), F.when(dominated, form_n).alias("form_n")),
        "near-words",
    )
    roots = chain_ends(near.where("form IS NOT NULL").select("word", "form"), _longest_chain(vocabulary, dominance))
    return (
        vocabulary.join(near, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"),
            "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        )
    )


def _longest_chain(vocabulary: DataFrame, dominance: int) -> int:
    """No chain of forms has more steps: each multiplies the number of occurrences."""
    most, steps = vocabulary.agg(F.max("n")).first()[0] or 0, 0
    while most >= dominance:
        most, steps = most // dominance, steps + 1
    return steps


def chain_ends(forms: DataFrame, longest: int) -> DataFrame:
    """Follow ``forms(word, form)`` to the end: ``word``, ``root``.  Each round doubles the stride."""
    ends = forms.select("word", F.col("form").alias("root"))
    reached = 1
    while reached < longest:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(
            ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots"
        )
        reached *= 2
    return ends


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs of near words in ``vocabulary(word, n)``: ``word``, ``n``, ``near``, ``near_n``."""
    spark = vocabulary.sparkSession
    sizes = {r.length: r.n for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    shards = Shards(sizes)
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in letters if r.c), dtype=np.uint64)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, _, codes in _by_length(batch["word"]):
                blocks, bits = shards.places(length, (codes * _powers(length)).sum(axis=1, dtype=np.uint64))
                yield pd.DataFrame({"block": blocks, "bits": bits.view(np.int64)})

    filled = stored(
        vocabulary.select("word").mapInPandas(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")),
        "spelling-filter",
    )
    found = []
    for first in range(0, shards.blocks, SLICE_BLOCKS):
        part = filled.where(F.col("block").between(first, first + SLICE_BLOCKS - 1)).toPandas()
        bits = np.zeros(min(SLICE_BLOCKS, shards.blocks - first), dtype=np.uint64)
        bits[part["block"].to_numpy() - first] = part["bits"].to_numpy().view(np.uint64)
        found.append(_probe(vocabulary, shards, alphabet, first, spark.sparkContext.broadcast(bits)))
    if not found:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = stored(reduce(DataFrame.union, found).join(known, "near").select("word", "n", "near", "near_n"), "near-pairs")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


class Shards:
    """A range of filter blocks for each word length, in proportion to its number of words."""

    def __init__(self, sizes: dict[int, int]):
        self.ranges: dict[int, tuple[int, int]] = {}
        self.blocks = 0
        for length, n in sorted(sizes.items()):
            self.ranges[length] = self.blocks, 1 + n // WORDS_PER_BLOCK
            self.blocks += 1 + n // WORDS_PER_BLOCK

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word of ``length``, and the four bits that stand for it there."""
        first, size = self.ranges[length]
        mixed = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        bits = np.zeros_like(mixed)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        return (first + (mixed >> np.uint64(24)) % np.uint64(size)).astype(np.int64), bits


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length - 1, FACTOR, dtype=np.uint64)), dtype=np.uint64)


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the positions of its words in ``words``, and their code points as a matrix."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        points = "".join(words.iloc[rows]).encode("utf-32-le")
        yield int(length), rows, np.frombuffer(points, dtype="<u4").reshape(len(rows), length).astype(np.uint64)


def _probe(vocabulary: DataFrame, shards: Shards, alphabet: np.ndarray, first: int, filter_bits) -> DataFrame:
    """Edits that one slice of the filters lets through: ``word``, ``n``, ``near``.

    Deletions, and replacements by later letters: the other pairs are these seen from the other side.
    """

    def passed(length: int, hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
        blocks, bits = shards.places(length, hashes)
        held = filter_bits.value
        inside = wanted & (blocks >= first) & (blocks < first + len(held))
        return np.nonzero(inside & (held[np.where(inside, blocks - first, 0)] & bits == bits))

    def overlaps(length: int) -> bool:
        start, size = shards.ranges.get(length, (0, 0))
        return size > 0 and start < first + len(filter_bits.value) and start + size > first

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, near, source = batch["word"].tolist(), [], []
            for length, rows, codes in _by_length(batch["word"]):
                powers = _powers(length)
                terms = codes * powers
                whole = terms.sum(axis=1, dtype=np.uint64)
                before = np.zeros_like(whole)
                for i in range(length):
                    here = codes[:, i]
                    if overlaps(length - 1):
                        # Of equal letters in a row, deleting any gives the same word: take the last.
                        distinct = here != codes[:, i + 1] if i + 1 < length else np.ones(len(rows), dtype=bool)
                        for r in passed(length - 1, before + (whole - before - terms[:, i]) * INVERSE, distinct)[0]:
                            word = words[rows[r]]
                            near.append(word[:i] + word[i + 1 :])
                            source.append(rows[r])
                    if overlaps(length):
                        replaced = whole[:, None] + (alphabet[None, :] - here[:, None]) * powers[i]
                        for r, c in zip(*passed(length, replaced, alphabet[None, :] > here[:, None])):
                            word = words[rows[r]]
                            near.append(word[:i] + chr(alphabet[c]) + word[i + 1 :])
                            source.append(rows[r])
                    before = before + terms[:, i]
            yield pd.DataFrame({
                "word": batch["word"].to_numpy()[source], "n": batch["n"].to_numpy()[source], "near": near,
            }) if near else batch.iloc[:0].assign(near="")

    return vocabulary.select("word", "n").mapInPandas(edits, "word string, n long, near string")
