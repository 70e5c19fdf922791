"""Token ids in compact files that still give quick access to single documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import AddedToken, Tokenizer

from grantscope.llm.samples import bounded_sample
from grantscope.session import broadcast_if_small

# Documents are packed into blocks of about this many ids, or one longer document.
BLOCK_IDS = 1_000_000
# The dictionary is trained on the first ids of a bounded sample of documents.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 4096, 64 * 1024
# A worker remembers the ids of this many words; the bound changes no result.
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE, CHARACTERS_AT_ONCE = 10_000, 8_000_000

BLOCK = (
    "partition int, block int, dictionary string, first_doc long, last_doc long, n_ids long, "
    "doc_ids array<long>, counts array<long>, offsets array<long>, payload binary"
)


class WordEncoder:
    """A tokenizer whose words never cross white space, so that words can be remembered."""

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # No word holds a line feed.  As a token of its own, it parts words that are encoded in one call.
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.line_feed = self.tokenizer.token_to_id("\n")
        self.end = np.array([end_id], dtype="<u4").tobytes()
        # A space between a letter and punctuation that the tokenizer parts from it anyway changes no token, and
        # leaves fewer different words.  Other letters than these may become a letter and an accent of its own,
        # which belongs to the punctuation.
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str
        parted = [c for c in punctuation if all(pieces(f"a{c}{after}")[0] == pieces("a")[0] for after in ("", "b", c))]
        self.word_end = f"([A-Za-zÀ-ÖØ-öø-ÿ])([\\n{re.escape(''.join(parted))}])"
        # Remembered words, those met last in front, and the ids of each.
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian unsigned 32-bit integers."""
        # Other white space stays inside a word, where the tokenizer treats it as it always does.
        spaced = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(spaced, self.word_end, r"\1 \2"), " ")
        met = split.flatten().dictionary_encode()
        words, known = met.dictionary, pc.index_in(met.dictionary, value_set=self.words)
        new = known.is_null()
        ids = pc.replace_with_mask(self.ids.take(known), new, self._encoded(words.filter(new)))
        self._remember(words, ids)
        of_texts = pa.LargeListArray.from_arrays(split.offsets.cast("int64"), ids.take(met.indices))
        return [own + self.end for own in pc.binary_join(of_texts, pa.scalar(b"", ids.type)).to_pylist()]

    def _encoded(self, words: pa.Array) -> pa.Array:
        found = [pa.array([], pa.large_binary())]
        for start in range(0, len(words), WORDS_AT_ONCE):
            text = "\n".join(words[start : start + WORDS_AT_ONCE].to_pylist())
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            parted = ids == self.line_feed
            # Without the line feeds, each word ends where the next one starts.
            ends = np.flatnonzero(parted) - np.arange(np.count_nonzero(parted))
            offsets = 4 * np.array([0, *ends, len(ids) - len(ends)], dtype="int64")
            content = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~parted])]
            found.append(pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, content))
        return pa.concat_arrays(found)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        older = pc.invert(pc.is_in(self.words, value_set=words))
        room = max(0, REMEMBERED_WORDS - len(words))
        self.words = pa.concat_arrays([words, self.words.filter(older)[:room]])
        self.ids = pa.concat_arrays([ids, self.ids.filter(older)[:room]])


@cache
def _encoder(definition: str, end_id: int) -> WordEncoder:
    return WordEncoder(definition, end_id)


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A zstandard dictionary for id arrays; a few raw samples where there is too little to train on."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = _encoder(definition, end_id).encode(batch["text"].fillna("").tolist())
            yield pd.DataFrame({"ids": [i[: 4 * SAMPLE_IDS] for i in ids]})

    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", SAMPLE_DOCUMENTS)
    samples = [bytes(r.ids) for r in sample.mapInPandas(rows, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 1) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids below ``path`` in ascending doc_id order.

    ``definition`` is a tokenizer in the JSON format of the tokenizers library, whose words must
    not cross white space.  ``end_id`` closes each document.  A null text counts as empty; rows
    without doc_id have no place in the order and are left out.

    ``path/blocks`` holds Parquet rows of packed documents.  Each document is its own zstandard
    frame in ``payload``; ``doc_ids``, ``counts`` and ``offsets`` say which document starts where,
    so one document is read without its neighbours.  All frames share one dictionary, stored in
    ``path/dictionary`` and named by its hash in every block.  Spark commits the files, so a lost
    executor leaves no half-written block.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, definition, end_id)
    name = sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "name string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, number, size = TaskContext.get().partitionId(), 0, 0
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        doc_ids, counts, frames = [], [], []

        def block() -> pd.DataFrame:
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            row = (partition, number, name, doc_ids[0], doc_ids[-1], sum(counts), doc_ids, counts, offsets, b"".join(frames))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK.split(", ")])

        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHARACTERS_AT_ONCE):
                ids = _encoder(definition, end_id).encode(part["text"].tolist())
                for doc_id, own in zip(part["doc_id"], ids):
                    doc_ids.append(doc_id), counts.append(len(own) // 4), frames.append(compressor.compress(own))
                    size += counts[-1]
                    if size >= BLOCK_IDS:
                        yield block()
                        number, size = number + 1, 0
                        doc_ids, counts, frames = [], [], []
        if doc_ids:
            yield block()

    (
        docs.select("doc_id", "text")
        .where("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(pack, BLOCK)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents below ``path``: ``doc_id``, ``start`` (ids of all documents before), ``ids``.

    A filter on the blocks' ``first_doc`` and ``last_doc`` reaches the files, see ``read_document``.
    """
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # First the partitions' totals, then the blocks within each: no task sorts all blocks.
    order = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("partition").agg(F.sum("n_ids").alias("n"))
    before = totals.select("partition", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    within = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("partition", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("within"))
        .join(before, "partition")
        .select("partition", "block", (F.col("before") + F.col("within")).alias("first_id"))
    )
    return _unpacked(blocks.join(broadcast_if_small(starts), ["partition", "block"]), path)


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from its own block and its own frame."""
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    for block in blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)).collect():
        if doc_id in block.doc_ids:
            at = block.doc_ids.index(doc_id)
            end = [*block.offsets, len(block.payload)][at + 1]
            frame = bytes(block.payload[block.offsets[at] : end])
            return np.frombuffer(_decompressor(_stored_dictionary(spark, path)).decompress(frame), dtype="<u4")
    return None


def _stored_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first().content)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))


def _unpacked(blocks: DataFrame, path: str) -> DataFrame:
    dictionary = _stored_dictionary(blocks.sparkSession, path)
    name = sha256(dictionary).hexdigest()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = _decompressor(dictionary)
        for batch in batches:
            for b in batch.itertuples():
                if b.dictionary != name:
                    raise ValueError(f"block written with dictionary {b.dictionary}, found {name}")
                ends = [*b.offsets[1:], len(b.payload)]
                ids = [decompressor.decompress(b.payload[a:e]) for a, e in zip(b.offsets, ends)]
                starts = b.first_id + np.cumsum([0, *b.counts])[:-1]
                yield pd.DataFrame({"doc_id": b.doc_ids, "start": starts, "ids": ids})

    wanted = blocks.select("dictionary", "first_id", "doc_ids", "counts", "offsets", "payload")
    return wanted.mapInPandas(rows, "doc_id long, start long, ids binary")
