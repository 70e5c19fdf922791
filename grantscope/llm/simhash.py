"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from grantscope.llm.runs import Unions, key_runs
from grantscope.operators.components import connected_components
from grantscope.session import stored

# The seed of Spark's own xxhash64 function.
HASH_SEED = 42
# Shingle hashes are added up in blocks of this many, so a very long text needs no more memory.
HASH_BLOCK = 1 << 16


def near_duplicate_documents(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` whose fingerprints differ in few bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id``, the smallest doc_id reachable over links between fingerprints that differ in
    at most ``max_bits`` bits.  Documents of one fingerprint are linked as a class, never pairwise.
    A null text counts as empty, a text without words has fingerprint zero, and a row whose doc_id
    is null links with nothing and has a null component.  Further columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"),
        "fingerprint-classes",
    )
    components = connected_components(fingerprint_links(classes, max_bits))
    labelled = classes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.expr("if(doc_id IS NULL, NULL, component_id)").alias("component_id")
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The SimHash of every document's lower-cased word shingles: ``doc_id``, ``fingerprint``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text or "", shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, "u8").view("i8")})

    return docs.select("doc_id", "text").mapInPandas(rows, "doc_id long, fingerprint long")


def fingerprint(text: str, shingle_words: int) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes, repeats included.

    Only A-Z are lower-cased and only ASCII white space separates words, as bytes do both.  A text
    with fewer words than a shingle is hashed whole.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all nodes whose fingerprints differ in few bits.

    Cut into ``max_bits + 3`` blocks, two such fingerprints agree in at least three of them.  So
    every choice of three blocks deals the distinct fingerprints into shards, each shard becomes
    one BK-tree where its rows arrive, and each fingerprint is looked up only in the trees that
    can hold a match.  Three blocks fix so many bits that even the fingerprints of one large group
    of near copies spread over many shards.
    """
    edges = [round(i * 64 / (max_bits + 3)) for i in range(max_bits + 4)]
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = np.array([sum(c) for c in combinations(blocks, 3)], dtype="u8").view("i8").tolist()
    shards = F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shard"))
        for i, m in enumerate(masks)
    ))
    return (
        classes.select("node", "fingerprint", F.inline(shards))
        .repartition("choice", "shard")
        .sortWithinPartitions("choice", "shard", "node")
        .mapInPandas(partial(_tree_links, max_bits=max_bits), "src long, dst long")
    )


def _tree_links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    for shard in key_runs(batches, ["choice", "shard"]):
        nodes = shard["node"].to_numpy()
        values = shard["fingerprint"].to_numpy().view("u8").tolist()
        groups, tree = Unions(len(values)), BKTree()
        for i, value in enumerate(values):
            for j in tree.add(value, i, max_bits):
                groups.join(i, j)
        src, dst = groups.links()
        if src:
            yield pd.DataFrame({"src": nodes[src], "dst": nodes[dst]})


class BKTree:
    """Fingerprints in a tree whose children are keyed by their Hamming distance to the parent."""

    def __init__(self):
        self.root = None

    def add(self, value: int, name: int, radius: int) -> list[int]:
        """Add ``value`` and return the names of all earlier values within ``radius``.

        By the triangle inequality, a match below a node at distance d hangs on an edge between
        ``d - radius`` and ``d + radius``; no other edge is followed.
        """
        found = []
        new = (value, name, {})
        if self.root is None:
            self.root = new
            return found
        pending = [self.root]
        while pending:
            other, other_name, children = pending.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other_name)
            pending += [
                children[d] for d in range(distance - radius, distance + radius + 1) if d in children
            ]
        node = self.root
        while (distance := (value ^ node[0]).bit_count()) in node[2]:
            node = node[2][distance]
        node[2][distance] = new
        return found
