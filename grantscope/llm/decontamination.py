"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.session import broadcast_if_small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What separates lower-cased words: ASCII characters other than letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The size of the bit map of short items' hashes, a power of two.  It changes no result.
BIT_MAP_LONGS = 16_384


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 5, one_in: int = 20
) -> DataFrame:
    """Find the words of ``docs(doc_id, text)`` that lie in passages of ``benchmark(item_id, text)``.

    A passage is ``window`` consecutive words of an item, or the whole item if it has fewer.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (sorted ids, as strings, of the items whose passages occur) and
    ``contaminated`` (some word is hit, and at least one in ``one_in``).  A null text has no
    words; an item without words has no passage; an item without id marks words but is not listed.

    Every window of words keeps only the smallest hash of its ``gram``-word sequences, once for all
    neighbouring windows that share it.  Equal windows keep equal hashes, so joining these few
    fingerprints finds every shared window; hits are then extended and compared word by word (as
    64-bit hashes).  Each distinct stretch of text is compared once, however many documents hold
    it.  The benchmark's fingerprints are broadcast only if they are few.  Items shorter than a window
    are found in one further pass over the texts, whatever their lengths.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _word_hashes())
    items = stored(benchmark.select(F.col("item_id").cast("string"), _word_hashes()), "benchmark-words")
    found = [_hits(texts, items.where(f"size(words) >= {window}"), window, gram)]
    short = items.where(f"size(words) BETWEEN 1 AND {window - 1}")
    if not short.isEmpty():
        found.append(_short_hits(texts, short, window, gram))
    counted = reduce(DataFrame.unionByName, found).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    n_hit = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, hit: F.struct(
            F.greatest(done["end"], hit["end"]).alias("end"),
            (done["words"] + F.greatest(hit["end"] - F.greatest(done["end"], hit["start"]), F.lit(0))).alias("words"),
        ),
        lambda done: done["words"].cast("long"),
    )
    return counted.select("doc_id", F.col("n_words").cast("long"), n_hit.alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    )


def _word_hashes() -> Column:
    """The words of ``text``, lower-cased in A-Z only, as an array of hashes."""
    # On pure ASCII text, lower() does the same and is much faster than translate().
    is_ascii = F.octet_length("text") == F.char_length("text")
    lowered = F.when(is_ascii, F.lower("text")).otherwise(F.translate("text", UPPER, LOWER))
    words = F.transform(F.array_remove(F.split(lowered, SEPARATOR), ""), lambda w: F.xxhash64(w))
    return F.coalesce(words, F.array().cast("array<bigint>")).alias("words")


def _hits(texts: DataFrame, items: DataFrame, window: int, gram: int) -> DataFrame:
    """The stretches of each text that hold windows of ``items``, and one row for the text itself.

    Columns: ``row``, ``doc_id``, ``n_words``, ``hits`` (word ranges ``(start, end)``) and ``items``.
    """
    prints = _winnowed(items, window, gram).where("print IS NOT NULL").select("print").distinct()
    known = broadcast_if_small(prints)
    segments = _winnowed(texts, window, gram).withColumn("n_words", F.size("words"))
    stretch = F.expr(f"if(start >= 0, slice(words, start + 1, stop - start + {window - 1}), NULL)")
    if known is prints:
        # The fingerprints meet in a shuffle, which should carry stretches instead of whole texts.
        segments = segments.withColumn("words", stretch).withColumn("stretch", F.col("words"))
        # Rows of whole texts stay whatever they meet; a number of their own spreads them over all tasks.
        segments = segments.withColumn("print", F.coalesce("print", "row"))
    found = segments.join(known.withColumn("known", F.lit(True)), "print", "left").where("known OR start < 0")
    if known is not prints:
        found = found.withColumn("stretch", stretch)
    found = stored(found.select("row", "doc_id", "n_words", "start", "stretch"), "benchmark-candidates")

    passages = items.select("item_id", F.explode(_windows("words", window)).alias("passage"))
    passages = passages.groupBy("passage").agg(F.collect_set("item_id").alias("items"))
    matched = (
        found.where("stretch IS NOT NULL")
        .select("stretch")
        .distinct()
        .select("stretch", F.posexplode(_windows("stretch", window)).alias("at", "passage"))
        .join(passages, "passage")
        .groupBy("stretch")
        .agg(F.collect_list("at").alias("places"), F.flatten(F.collect_set("items")).alias("items"))
    )
    place = lambda at: F.struct((F.col("start") + at).alias("start"), (F.col("start") + at + window).alias("end"))
    hits = found.join(matched, "stretch").select(
        "row", "doc_id", "n_words", F.transform("places", place).alias("hits"), "items"
    )
    # Kept out of the join: without a stretch, the rows of all texts would meet in one task.
    return hits.unionByName(found.where("start < 0").select(
        "row",
        "doc_id",
        "n_words",
        F.array().cast("array<struct<start: int, end: int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    ))


def _short_hits(texts: DataFrame, items: DataFrame, window: int, gram: int) -> DataFrame:
    """The places of whole ``items`` of fewer than ``window`` words in each text, as ``_hits`` returns them.

    An item is one window, which keeps the smallest hash of its sequences of ``gram`` words (all of its
    words, if they are fewer).  A bit map of these hashes, of fixed size, drops nearly all other places
    of the texts before the join.
    """
    grams = range(1, min(gram, window - 1) + 1)
    gram_hash = lambda i, n: F.xxhash64(F.get("words", i), *_next("words", i, n))
    starts = lambda n: F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n))
    hashed = lambda places, n: F.transform(places, lambda i: F.struct(gram_hash(i, n).alias("print"), i.alias("at")))

    own = F.coalesce(*(F.when(F.least(F.size("words"), F.lit(grams[-1])) == n, F.array_min(hashed(starts(n), n))) for n in grams))
    passages = stored(items.groupBy("words").agg(F.collect_set("item_id").alias("items")), "benchmark-short-items")
    known = passages.select(F.col("words").alias("passage"), F.inline(F.array(own)))

    place, bit = F.expr(f"int(print & {BIT_MAP_LONGS - 1})"), F.expr("shiftleft(1L, int(shiftrightunsigned(print, 58)))")
    filled = dict(known.groupBy(place).agg(F.bit_or(bit)).collect())
    bit_map = F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(BIT_MAP_LONGS))), ",").cast("array<bigint>")

    def is_known(value: Column) -> Column:
        bits = F.get(bit_map, value.bitwiseAND(F.lit(BIT_MAP_LONGS - 1)).cast("int"))
        return F.getbit(bits, F.shiftrightunsigned(value, 58).cast("int")) == 1

    # An item around a sequence of words reaches at most this far to either side.
    reach = window - 2
    around = lambda i: F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1)
    candidates = F.concat(*(
        F.transform(
            F.coalesce(F.filter(starts(n), lambda i: is_known(gram_hash(i, n))), F.array().cast("array<int>")),
            lambda i: F.struct(gram_hash(i, n).alias("print"), i.alias("place"), around(i).alias("stretch")),
        )
        for n in grams
    ))
    start = F.col("place") - F.col("at")
    first = start - F.greatest(F.col("place") - reach, F.lit(0))
    return (
        texts.select("row", "doc_id", F.size("words").alias("n_words"), F.inline(candidates))
        .join(broadcast_if_small(known), "print")
        .where(start >= 0)
        .where(F.slice("stretch", first + 1, F.size("passage")) == F.col("passage"))
        .groupBy("row", "doc_id", "n_words", "passage")
        .agg(F.collect_list(F.struct(start.alias("start"), (start + F.size("passage")).alias("end"))).alias("hits"))
        .join(passages.withColumnRenamed("words", "passage"), "passage")
        .select("row", "doc_id", "n_words", "hits", "items")
    )


def _windows(words: str, size: int) -> Column:
    """All sequences of ``size`` neighbouring elements; none if there are fewer elements."""
    places = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.when(F.size(words) >= size, F.transform(places, lambda i: F.slice(words, i, size)))


def _winnowed(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """One row per stretch of windows with the same smallest hash, and one more per text.

    Adds ``start`` and ``stop``, the first window and the one after the last, and ``print``, the
    hash.  The row for the text itself has start -1 and no hash.
    """
    per_window = window - gram + 1
    # The last few of these run over the end and hash fewer words; no whole window reads them.
    grams = F.transform("words", lambda w, i: F.xxhash64(w, *_next("words", i, gram)))
    low = lambda i: F.least(F.get("grams", i), *_next("grams", i, per_window), F.lit(2**63 - 1))
    changed = lambda i: (i == 0) | (F.get("lows", i) != F.get("lows", i - 1))
    segment = lambda start, k: F.struct(
        start.alias("start"),
        F.coalesce(F.get("starts", k + 1), F.size("lows")).alias("stop"),
        F.get("lows", start).alias("print"),
    )
    whole = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("stop"), F.lit(None).cast("long").alias("print"))
    n_windows = F.size("words") - (window - 1)
    windows = F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1))
    begun = (
        texts.withColumn("grams", grams)
        .withColumn("lows", F.transform(windows, low))
        .withColumn("starts", F.filter(windows, changed))
    )
    segments = F.coalesce(F.transform("starts", segment), F.array().cast("array<struct<start: int, stop: int, print: bigint>>"))
    # A column of its own lets the generator run in compiled code, which copies no arrays per row;
    # the outer form keeps Spark from testing the never-empty array once more inside each lambda.
    listed = begun.withColumn("segments", F.concat(segments, F.array(whole)))
    return listed.select(*texts.columns, F.inline_outer("segments"))


def _next(array: str, i: Column, n: int) -> list[Column]:
    """The ``n - 1`` elements after position ``i``."""
    return [F.get(array, i + k) for k in range(1, n)]
