"""Language identification from word frequencies, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.samples import bounded_sample
from grantscope.session import stored

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4
# A worker remembers the scores of this many unseen words; the bound changes no result.
REMEMBERED_WORDS = 200_000


class Frequencies:
    """Log frequencies per language of some strings, as rows of one matrix."""

    def __init__(self, counts: dict[str, dict[str, int]], languages: list[str]):
        self.rows = {string: i for i, string in enumerate(counts)}
        table = np.array([[c.get(x, 0) for x in languages] for c in counts.values()], dtype=np.float32)
        table = table.reshape(len(counts), len(languages)) + 0.5
        self.logs = np.log(table) - np.log(table.sum(axis=0))

    def mean(self, strings: list[str]) -> np.ndarray | None:
        known = [self.rows[s] for s in strings if s in self.rows]
        return self.logs.take(known, axis=0).sum(axis=0) / len(known) if known else None


class LanguageModel:
    """Log frequencies per language of known words and of the character n-grams in them."""

    def __init__(self, words: dict[str, dict[str, int]], grams: dict[str, dict[str, int]]):
        """Both hold how often each language uses a string; ``grams`` are of all lengths."""
        self.languages = sorted({lang for by_lang in words.values() for lang in by_lang})
        self.words = Frequencies(words, self.languages)
        by_length = [{g: c for g, c in grams.items() if len(g) == n} for n in range(1, LONGEST_GRAM + 1)]
        self.grams = [Frequencies(known, self.languages) for known in by_length]
        # The scores of unseen words take the rows after those of the known ones.
        self.rows = dict(self.words.rows)
        self.scores = np.zeros((len(self.rows) + REMEMBERED_WORDS, len(self.languages)), dtype=np.float32)
        self.scores[: len(self.rows)] = self.words.logs

    def _row(self, word: str) -> int:
        """Score an unseen word by its longest n-grams that are known, averaged over the word."""
        row = self.rows[word] = len(self.rows)
        for n in range(LONGEST_GRAM, 0, -1):
            score = self.grams[n - 1].mean(_grams(word, n))
            if score is not None:
                self.scores[row] = score
                return row
        self.scores[row] = 0
        return row

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = WORD.findall(text.lower())
        # Signs such as ½ and ² make words, but are no letters.  Mostly the first word settles it.
        if not self.languages or not any(any(map(str.isalpha, word)) for word in words):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), REMEMBERED_WORDS):
            part = words[start : start + REMEMBERED_WORDS]
            if len(self.rows) + len(part) > len(self.scores):
                self.rows = dict(self.words.rows)
            rows = [self.rows[w] if w in self.rows else self._row(w) for w in part]
            total += self.scores.take(rows, axis=0).sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def train(docs: DataFrame, max_docs: int = 20_000, max_words: int = 20_000) -> LanguageModel:
    """Learn from at most ``max_docs`` rows of ``docs(doc_id, text, lang)`` with text and language.

    Spark counts the words and the character n-grams of all words.  The ``max_words`` most frequent
    words of each language become known words, so a rare language has as many as a common one.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for text in texts for w in WORD.findall(text.lower()))
                yield pd.DataFrame({"word": words.keys(), "lang": lang, "n": words.values()})

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams: dict[tuple[str, str], int] = defaultdict(int)
            for word, lang, n in zip(batch["word"], batch["lang"], batch["n"]):
                for length in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, length):
                        grams[gram, lang] += n
            yield pd.DataFrame([(*key, n) for key, n in grams.items()], columns=["word", "lang", "n"])

    schema = "word string, lang string, n long"
    total = lambda counts: counts.groupBy("word", "lang").agg(F.sum("n").alias("n"))
    words = stored(total(bounded_sample(labelled, "doc_id", max_docs).mapInPandas(count, schema)), "language-words")
    ranked = words.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
    known = ranked.groupBy("word").agg(F.min("rank").alias("rank"), by_lang).where(F.col("rank") <= max_words)
    grams = total(words.mapInPandas(count_grams, schema)).groupBy("word").agg(by_lang)
    return LanguageModel(*({r.word: r.by_lang for r in table.select("word", "by_lang").collect()} for table in (known, grams)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``docs(doc_id, text)``: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the language's probability among those learned.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text at a time becomes a Python string; a whole batch of them takes much memory.
            found = [model.predict(text.as_py() or "") for text in batch["text"]]
            langs, scores = pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], langs, scores], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, lang_pred string, score double"
    )
