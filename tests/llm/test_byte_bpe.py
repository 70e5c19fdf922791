"""Byte-pair encoding against the reference library, and back."""

from __future__ import annotations

import base64
import os
import random
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken

from grantscope.llm.byte_bpe import BLOCK_BYTES, SPLIT_PATTERN, Coder, _blocks, decode, encode
from grantscope.llm.jobs import token_digests
from grantscope.sources.tables import read_table


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@cache
def library(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, sf_small, vocabulary):
    odd = [(-1, None), (-2, ""), (-3, "  \n\n a b  c  "), (-4, "日本語 🙂 don't I'LL"), (-5, "x" * 500 + " " * 300),
           (-6, "<|endoftext|>"), (-7, "a\x00b\x1c c²½ ٣٤"), (-7, "the same id again")]
    docs = read_table(spark, sf_small, "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    want = sorted((r.doc_id, library(vocabulary).encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
    found = decode(encode(docs, vocabulary), vocabulary).collect()
    got = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found)
    assert got == want


def test_long_words(vocabulary):
    # Made-up words of few letters, in which equal pairs overlap and merge in any order.
    chance = random.Random(8)
    words = ["".join(chance.choices(letters, k=chance.randint(201, 600))) for letters in ("ab", "the", "=-", "ACGT", "éa") for _ in range(40)]
    words += ["=" * 300_001, "".join(chance.choices("ACGT", k=100_000)), "ha" * 5000 + "h"]
    found = Coder(vocabulary).encode(pd.Series(words))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library(vocabulary).encode_ordinary(word) for word in words]


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, vocabulary), vocabulary).collect() == []


def test_tasks_keep_one_worker_busy(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    digests = token_digests(docs, vocabulary)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert [row.n_tokens for row in digests.collect()] == [2]


def test_database_is_closed_between_tasks(vocabulary):
    coder = Coder(vocabulary)
    for text in ("qzxv jkqw", "wvxq zzkj"):
        with coder:
            ids = coder.encode([text])
            database = coder.sql
            assert coder.decode(ids) == [text.encode()]
        with pytest.raises(duckdb.ConnectionException):
            database.execute("SELECT 1")


def test_batches_do_not_pile_up():
    held = []

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes())
            yield pa.record_batch({"text": [None, *["made-up text " * 1000] * 1000]})

    blocks = list(map(lambda block: (block.num_rows, block.nbytes), _blocks(batches(), "text")))
    assert sum(rows for rows, _ in blocks) == 3003
    assert max(size for _, size in blocks) < 1.1 * BLOCK_BYTES
    assert max(held) - held[0] < BLOCK_BYTES
