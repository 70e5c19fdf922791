"""Pairs of similarly named organisations in one town, and how many of them are known aliases.

Organisations of one town whose names have the same words form a class.  Similar classes are found by
a set-similarity join on their rarest words, so neither the organisations of a town nor those that
share a common word such as "university" are ever paired with each other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.parsing import trimmed
from grantscope.session import broadcast_if_small, stored

_TOWN = ["country", "town"]
HALF = Fraction(1, 2)


def name_classes(register: DataFrame, checked: DataFrame) -> DataFrame:
    """Organisations of one town and one set of words, by the institution they are known to be.

    One row per class and ``canonical_id`` (null for unchecked ids): ``class_id`` (the smallest
    org_id of the class), ``country``, ``town``, ``words`` and ``n``.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.upper("legal_name"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))
    named = register.select("org_id", "country", F.lower(trimmed("city")).alias("town"), words.alias("words"))
    usable = named.where("country IS NOT NULL AND town IS NOT NULL AND size(words) > 0")
    counted = (
        usable.join(checked.select("org_id", "canonical_id"), "org_id", "left")
        .groupBy(*_TOWN, "words", "canonical_id").agg(F.count("*").alias("n"), F.min("org_id").alias("first_id"))
    )
    ids = counted.groupBy(*_TOWN, "words").agg(F.min("first_id").alias("class_id"))
    return counted.join(ids, [*_TOWN, "words"]).drop("first_id")


def similar_classes(classes: DataFrame, at_least: Fraction = HALF) -> DataFrame:
    """Pairs of different ``classes(class_id, country, town, words)`` in one town with similar names.

    Similarity is the share of common words among all words of both.  Returns ``a``, ``b``, ``common``
    and ``total``, each pair once.  Two sets of s and t words that are similar enough have at least
    o = (s + t) * at_least / (1 + at_least) words in common; so, with all words in one order, they
    share one of the first s - o + 1 words of one and t - o + 1 of the other.  Rare words come first.
    """
    up, down = at_least.numerator, at_least.denominator
    word_rows = classes.select("class_id", *_TOWN, F.explode("words").alias("word"))
    rarity = broadcast_if_small(word_rows.groupBy("word").agg(F.count("*").alias("uses")))
    ordered = (
        word_rows.join(rarity, "word").groupBy("class_id", *_TOWN)
        .agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("words"))
        .select("class_id", *_TOWN, F.col("words.word").alias("words"), F.size("words").alias("own"))
    )
    needed = F.ceil((F.col("own") + F.col("other")) * up / (up + down))
    keys = (
        ordered.withColumn("other", F.explode(F.sequence(F.ceil(F.col("own") * up / down), F.floor(F.col("own") * down / up))))
        .withColumn("word", F.explode(F.slice("words", F.lit(1), (F.col("own") - needed + 1).cast("int"))))
    )
    smaller = keys.where("own <= other").select(
        *_TOWN, "word", F.col("own").alias("s"), F.col("other").alias("t"), F.col("class_id").alias("a"), F.col("words").alias("a_words")
    )
    larger = keys.where("own >= other").select(
        *_TOWN, "word", F.col("other").alias("s"), F.col("own").alias("t"), F.col("class_id").alias("b"), F.col("words").alias("b_words")
    )
    shared = F.array_intersect("a_words", "b_words")
    pairs = smaller.join(larger, [*_TOWN, "word", "s", "t"]).where("s < t OR a < b")
    # A pair meets at each common word among the first ones: the first of all counts.
    return (
        pairs.where(F.get(shared, F.lit(0)) == F.col("word"))
        .select("a", "b", F.size(shared).alias("common"), (F.col("s") + F.col("t") - F.size(shared)).alias("total"))
        .where(F.col("common") * down >= F.col("total") * up)
    )


def alias_precision(register: DataFrame, checked: DataFrame) -> DataFrame:
    """How many proposed pairs of ``register(org_id, legal_name, country, city)`` are aliases.

    A pair is proposed if both are in one town and half of all their words are common.  It is judged
    if ``checked(org_id, canonical_id)`` has both, and confirmed if they are one institution there.
    One row per ``level``, the similarity in tenths.
    """
    known = stored(name_classes(register, checked), "name-classes")
    judged = F.col("canonical_id").isNotNull()
    pairs_of = lambda n: n * (n - 1) / 2
    classes = known.groupBy("class_id", *_TOWN, "words").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(judged, F.col("n"))), F.lit(0)).alias("checked"),
        F.coalesce(F.sum(F.when(judged, pairs_of(F.col("n")))), F.lit(0)).alias("confirmed"),
    )
    within = classes.where("n > 1").select(
        F.lit(10).alias("level"), pairs_of(F.col("n")).alias("n_pairs"), pairs_of(F.col("checked")).alias("n_judged"),
        F.col("confirmed").alias("n_confirmed"),
    )
    level = F.expr("int(10 * common div total)").alias("level")
    similar = stored(similar_classes(classes).select("a", "b", level), "similar-classes")
    side = lambda name: classes.select(F.col("class_id").alias(name), F.col("n").alias(f"{name}_n"), F.col("checked").alias(f"{name}_checked"))
    between = similar.join(side("a"), "a").join(side("b"), "b").select(
        "level", (F.col("a_n") * F.col("b_n")).alias("n_pairs"), (F.col("a_checked") * F.col("b_checked")).alias("n_judged"),
        F.lit(0).alias("n_confirmed"),
    )
    share = lambda name: known.where(judged).select(F.col("class_id").alias(name), "canonical_id", F.col("n").alias(f"{name}_n"))
    confirmed = similar.join(share("b"), "b").join(share("a"), ["a", "canonical_id"]).select(
        "level", F.lit(0).alias("n_pairs"), F.lit(0).alias("n_judged"), (F.col("a_n") * F.col("b_n")).alias("n_confirmed")
    )
    counts = ["n_pairs", "n_judged", "n_confirmed"]
    return (
        within.union(between).union(confirmed).groupBy("level").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
        .withColumn("precision", F.when(F.col("n_judged") > 0, F.col("n_confirmed") / F.col("n_judged")))
    )
