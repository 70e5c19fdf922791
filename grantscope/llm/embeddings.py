"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.runs import Unions, key_runs
from grantscope.operators.components import connected_components
from grantscope.session import broadcast_if_small, stored

# Bits of each sort key; more than any table needs to tell its vectors' neighbourhoods apart.
KEY_BITS = 48
# Vectors of one group compared as one matrix when links are counted.
TILE_ROWS = 2048


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, passes: int = 12, window: int = 256, recall: float = 0.999
) -> DataFrame:
    """Link vectors of ``vectors(vec_id, embedding, label)`` with a cosine of ``min_cosine`` or more.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable over links) and ``kept`` (the vector
    stands for its component).  Only vectors of equal, non-null label and equal length are
    compared.  A vector that is null, empty or zero, or holds a null or non-finite component,
    links with nothing.  A repeated row counts as one more vector.

    Each pass sorts the vectors by the signs of random projections, written one after another, and
    compares each with at least ``window`` neighbours before it in double precision.  A pair is
    missed only if it is far apart in every pass.  Each label gets as many passes as its number of
    different vectors demands, and at least ``passes``, so that a pair at a cosine of ``min_cosine``
    is found with probability ``recall`` among evenly spread vectors; see ``passes_needed``.

    Equal vectors are compared as one class.  Links are then counted exactly, by comparing all
    classes of a component in tiles; only counts leave a tile.  This work grows with the square of
    the number of *different* vectors in one component, as an exact number of links demands.
    """
    keyed = vectors.select(
        "vec_id",
        "label",
        F.xxhash64("embedding").alias("hash"),
        F.xxhash64(F.lit(1), "embedding").alias("hash2"),
        F.when(_comparable(), F.col("embedding")).alias("embedding"),
    )
    equal = ["label", "hash", "hash2"]
    classes = stored(
        keyed.where("embedding IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL")
        .groupBy(*equal)
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        ),
        "vector-classes",
    )
    components = connected_components(_pass_links(classes, min_cosine, passes, window, recall))
    members = classes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = stored(members, "vector-members")
    counted = members.join(_link_counts(members, min_cosine), "node", "left").select(
        *equal, "component", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")
    )
    result = keyed.withColumn("label", F.expr("if(embedding IS NULL, NULL, label)"))
    return result.join(counted, equal, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _comparable():
    """The vector has a direction: no null or non-finite component, and not all zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists("embedding", lambda x: x != 0)


def _unit_rows(embeddings: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, scaled first so that no square over- or underflows."""
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(rows: int, min_cosine: float, window: int, recall: float) -> int:
    """Passes after which a pair at ``min_cosine`` among ``rows`` vectors is found with ``recall``.

    Two vectors at cosine c agree in each sign with probability 1 - arccos(c) / pi, and need about
    log2(rows / window) equal leading signs to be neighbours in one pass.
    """
    agree = 1 - math.acos(min(1.0, max(0.0, min_cosine))) / math.pi
    found = agree ** math.log2(max(1.0, rows / window))
    return 1 if found >= recall else math.ceil(math.log(1 - recall) / math.log1p(-found))


def _pass_links(
    classes: DataFrame, min_cosine: float, passes: int, window: int, recall: float
) -> DataFrame:
    """Links ``(src, dst)`` between classes found near each other in some pass."""
    sized = classes.select("node", "label", "embedding", F.size("embedding").alias("size"))
    # Only labels with more vectors than a window holds can need further passes.
    counts = sized.groupBy("label", "size").agg(F.count("*").alias("rows")).where(F.col("rows") > window)
    needed = partial(passes_needed, min_cosine=min_cosine, window=window, recall=recall)
    schema = "pass int, label {}, size int, key long, node long, embedding {}".format(
        *(classes.schema[c].dataType.simpleString() for c in ("label", "embedding"))
    )
    order = ["pass", "label", "size", "key", "node"]
    return (
        sized.join(broadcast_if_small(counts), ["label", "size"], "left")
        .select("node", "label", "embedding", "size", F.coalesce("rows", F.lit(0)).alias("rows"))
        .mapInPandas(partial(_pass_keys, passes=passes, needed=needed), schema)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(
            partial(_window_links, min_cosine=min_cosine, window=window), "src long, dst long"
        )
    )


def _pass_keys(
    batches: Iterator[pd.DataFrame], passes: int, needed: Callable[[int], int]
) -> Iterator[pd.DataFrame]:
    """Every vector once per pass, with the signs of that pass's random projections as a number.

    ``rows`` vectors of a label take ``needed(rows)`` passes, and at least ``passes``.
    """
    weights = 1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
    for batch in batches:
        for (size, count), rows in batch.groupby(["size", "rows"]):
            units = _unit_rows(rows["embedding"])
            for number in range(max(passes, needed(count))):
                planes = np.random.default_rng([number, size]).standard_normal((size, KEY_BITS))
                yield pd.DataFrame({
                    "pass": number,
                    "label": rows["label"],
                    "size": size,
                    "key": (units @ planes > 0) @ weights,
                    "node": rows["node"],
                    "embedding": rows["embedding"],
                })


def _window_links(
    batches: Iterator[pd.DataFrame], min_cosine: float, window: int
) -> Iterator[pd.DataFrame]:
    """Compare each block of ``window`` sorted rows with itself and the block before it."""
    before = None
    for batch in batches:
        for _, rows in batch.groupby(["pass", "label", "size"], sort=False):
            name = tuple(rows[["pass", "label", "size"]].iloc[0])
            nodes, units = rows["node"].to_numpy(), _unit_rows(rows["embedding"])
            if before is not None and before[0] == name:
                nodes, units = np.append(before[1], nodes), np.concatenate([before[2], units])
            for start in range(0, len(nodes), window):
                block = slice(max(0, start - window), start + window)
                near = np.triu(units[block] @ units[block].T >= min_cosine, 1)
                groups = Unions(len(near))
                for i, j in zip(*np.nonzero(near)):
                    groups.join(i, j)
                src, dst = groups.links()
                if src:
                    yield pd.DataFrame({"src": nodes[block][src], "dst": nodes[block][dst]})
            before = (name, nodes[-window:], units[-window:])


def _link_counts(members: DataFrame, min_cosine: float) -> DataFrame:
    """Per class, the number of vectors in other classes of its component that it links with.

    A component is cut into tiles of about ``TILE_ROWS`` classes and every pair of tiles is one
    comparison, so a very large component is spread over many tasks.
    """
    sizes = members.groupBy("component").count().where("count > 1").select(
        "component", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles")
    )
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (
        members.select("node", "copies", "component", "embedding")
        .join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "component",
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            "own", "node", "copies", "embedding",
        )
    )
    keys = ["component", "first", "second"]
    return (
        dealt.repartition(*keys)
        .sortWithinPartitions(*keys, "node")
        .mapInPandas(partial(_tile_counts, min_cosine=min_cosine), "node long, others long")
        .groupBy("node")
        .agg(F.sum("others").alias("others"))
    )


def _tile_counts(batches: Iterator[pd.DataFrame], min_cosine: float) -> Iterator[pd.DataFrame]:
    for tile in key_runs(batches, ["component", "first", "second"]):
        units = _unit_rows(tile["embedding"])
        near = units @ units.T >= min_cosine
        np.fill_diagonal(near, False)
        if tile["first"].iloc[0] != tile["second"].iloc[0]:
            own = tile["own"].to_numpy()
            near &= own[:, None] != own[None, :]  # rows of one tile meet in that tile's own pair
        yield pd.DataFrame({"node": tile["node"], "others": near @ tile["copies"].to_numpy()})
