"""Byte-level BPE encoding and decoding, with the merges run as recursive SQL."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# The words of the GPT-2 family of vocabularies: contractions, letters, digits, signs and spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts are handled in blocks of about this many bytes, and a worker remembers the tokens of
# this many distinct words.  Both bound memory and change no result.
BLOCK_BYTES = 1_000_000
REMEMBERED_WORDS = 400_000

# Every word starts with one token per byte.  Each round joins neighbouring tokens with the merge
# table, contracts the leftmost pair of lowest rank in each word and goes on with the words that
# changed.  Keyed by word, the recursion keeps only each word's latest tokens.
MERGE_WORDS = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, tokens FROM new_words
  UNION
    SELECT word, list_concat(tokens[:pos - 1], [merged], tokens[pos + 2:])
    FROM state JOIN (
        SELECT word, min(merged << 32 | pos) AS best, (best >> 32)::INT AS merged, best & 4294967295 AS pos
        FROM (
            SELECT word, unnest(range(1, len(tokens))) AS pos,
                unnest(tokens[:-2])::BIGINT << 32 | unnest(tokens[2:]) AS pair
            FROM state WHERE len(tokens) > 1
        ) JOIN merges USING (pair)
        GROUP BY word
    ) USING (word)
)
SELECT word, tokens FROM state ORDER BY word
"""

# A long word, such as a ruler of equal signs or a DNA sequence, would take a round for nearly every byte.
# Here a round contracts all places of its lowest rank, from the left and without overlaps.  It stops
# where a new token and its neighbour form a token of still lower rank, which must go first.
MERGE_LONG_WORDS = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, tokens FROM new_words
  UNION
    (WITH pairs AS (
        SELECT word, unnest(range(1, len(tokens))) AS pos, unnest(list_concat([NULL], tokens[:-3]))::BIGINT AS before,
            unnest(tokens[:-2])::BIGINT << 32 | unnest(tokens[2:]) AS pair, unnest(list_concat(tokens[3:], [NULL])) AS after
        FROM state WHERE len(tokens) > 1
    ), lowest AS (
        SELECT word, pos, merged, row_number() OVER (PARTITION BY word ORDER BY pos) AS nth,
            ((before << 32) | merged) IN (FROM early) OR (merged::BIGINT << 32 | after) IN (FROM early)
                OR (merged::BIGINT << 32 | merged) IN (FROM early) AS disturbs
        FROM (FROM pairs JOIN merges USING (pair) QUALIFY merged = min(merged) OVER (PARTITION BY word))
    ), ready AS (
        FROM lowest QUALIFY nth <= coalesce(min(nth) FILTER (disturbs) OVER (PARTITION BY word), nth)
    ), chosen AS (
        FROM ready QUALIFY row_number() OVER (PARTITION BY word, pos - nth ORDER BY pos) % 2 = 1
    ), changed AS (
        SELECT word, pos, merged AS token FROM chosen UNION ALL SELECT word, pos + 1, NULL FROM chosen
    ), present AS (
        SELECT word, unnest(range(1, len(tokens) + 1)) AS pos, unnest(tokens) AS token
        FROM state SEMI JOIN chosen USING (word)
    )
    SELECT word, list(coalesce(changed.token, present.token) ORDER BY pos)
    FROM present LEFT JOIN changed USING (word, pos)
    WHERE changed.pos IS NULL OR changed.token IS NOT NULL
    GROUP BY word)
)
SELECT word, tokens FROM state ORDER BY word
"""
LONG_WORD_BYTES = 200

# The pieces are strings with one character per byte.  One thread adds them up in sorted order.
DECODE_TEXTS = """
SELECT doc, string_agg(piece, '') AS text
FROM (SELECT doc, piece FROM tokens JOIN vocabulary USING (id) ORDER BY doc, pos)
GROUP BY doc
"""


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode ``docs(doc_id, text)`` with the byte pairs of a rank file, without special tokens.

    ``vocabulary`` is the file's content: a base64 token and its rank per line.  Returns ``doc_id``
    and ``ids``, the token ids as little-endian unsigned 32-bit integers, one row per row of
    ``docs``.  A null text counts as empty.
    """

    def encoded(block: pa.RecordBatch) -> pa.RecordBatch:
        ids = _coder(vocabulary).encode(block["text"].fill_null("").to_pylist())
        return pa.RecordBatch.from_arrays([block["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _coder(vocabulary):
            yield from map(encoded, _blocks(batches, "text"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {id_type}, ids binary")


def decode(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for, to ``tokens(doc_id, ids)``."""

    def decoded(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = _coder(vocabulary).decode(block["ids"].to_pylist())
        return block.append_column("decoded", pa.array(texts, pa.binary()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _coder(vocabulary):
            yield from map(decoded, _blocks(batches, "ids"))

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(rows, f"doc_id {id_type}, ids binary, decoded binary")


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with about ``BLOCK_BYTES`` of ``column`` in all, or one longer row.

    Only a block's values become Python objects, and no batch is held while the next one arrives.
    """

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        number = sizes.cumsum(dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
        return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)

    return chain.from_iterable(map(cut, batches))


@cache
def _coder(vocabulary: bytes) -> Coder:
    return Coder(vocabulary)


class Coder:
    """An in-memory database with the vocabulary and its merges, and the words seen so far.

    Leaving its context closes the database, which else keeps the memory of its largest query for as
    long as the worker lives.  The next query opens it anew.
    """

    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.words: dict[str, bytes] = {}
        self.pattern = regex.compile(SPLIT_PATTERN)
        merges = [
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        # Pairs that form a token of lower rank than one of their own halves.
        early = [pair for pair, rank in merges if rank < max(pair >> 32, pair & 0xFFFFFFFF)]
        pieces = [token.decode("latin-1") for token in self.ranks]
        self.tables = {
            "merges": pa.table({"pair": [m[0] for m in merges], "merged": [m[1] for m in merges]}),
            "early": pa.table({"pair": early}),
            "vocabulary": pa.table({"id": list(self.ranks.values()), "piece": pieces}),
        }

    @cached_property
    def sql(self) -> duckdb.DuckDBPyConnection:
        sql = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        for name, table in self.tables.items():
            sql.register("given", table)
            sql.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        return sql

    def __enter__(self) -> Coder:
        return self

    def __exit__(self, *error: object) -> None:
        if "sql" in self.__dict__:
            self.sql.close()
            del self.sql

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        split = [self.pattern.findall(text) for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        self._learn(set().union(*split) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        """Find the tokens of new words: whole entries of the vocabulary directly, others by merging."""
        short, long = [], []
        for word in words:
            encoded = word.encode()
            rank = self.ranks.get(encoded)
            if rank is None:
                (long if len(encoded) > LONG_WORD_BYTES else short).append(word)
            else:
                self.words[word] = rank.to_bytes(4, "little")
        self._merge(short, MERGE_WORDS)
        self._merge(long, MERGE_LONG_WORDS)

    def _merge(self, words: list[str], statement: str) -> None:
        if not words:
            return
        encoded = [word.encode() for word in words]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(ends, self.bytes[np.frombuffer(b"".join(encoded), np.uint8)])
        self.sql.register("new_words", pa.table({"word": np.arange(len(words)), "tokens": tokens}))
        merged = self.sql.sql(statement).to_arrow_table()["tokens"].combine_chunks()
        ids = merged.flatten().to_numpy().astype("<u4").tobytes()
        cuts = (4 * merged.offsets.to_numpy()).tolist()
        self.words.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def decode(self, texts: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        doc = np.repeat(np.arange(len(texts)), [len(text) // 4 for text in texts])
        self.sql.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(ids)), "id": ids}))
        decoded = dict(self.sql.sql(DECODE_TEXTS).fetchall())
        return [decoded.get(i, "").encode("latin-1") for i in range(len(texts))]
