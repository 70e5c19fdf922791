"""Matching organisations: predicted activity types, alias candidates and an id crosswalk.

All three work on normalised names (:mod:`grantscope.functions.names`) with joins and
aggregations only.  None forms pairs within a group: alias candidates link each id to the
smallest id of its name-and-country group, and the crosswalk matches within one project.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.names import name_key, name_tokens
from grantscope.operators.merging import _aliases

SMOOTHING = 1.0


def train_activity_model(participants: DataFrame, smoothing: float = SMOOTHING) -> tuple[DataFrame, list[dict]]:
    """A multinomial naive Bayes model of activity type given the tokens of the legal name.

    Each distinct (name, activity type) is one training document, so organisations with many
    participations do not dominate.  Returns the per-(token, class) log-likelihood gains over an
    unseen token, and per-class constants (a few rows, one per activity type).
    """
    docs = (
        participants.filter(F.col("activity_type").isNotNull() & F.col("name").isNotNull())
        .select("name", "activity_type").distinct()
        .select(F.col("activity_type").alias("cls"), F.explode(name_tokens("name")).alias("token"))
    )
    token_counts = docs.groupBy("token", "cls").agg(F.count(F.lit(1)).alias("tc"))
    class_rows = participants.filter(F.col("activity_type").isNotNull() & F.col("name").isNotNull()).select(
        "name", F.col("activity_type").alias("cls")
    ).distinct().groupBy("cls").agg(F.count(F.lit(1)).alias("n_docs"))
    totals = token_counts.groupBy("cls").agg(F.sum("tc").alias("n_tokens"))
    vocabulary = token_counts.select("token").distinct().count()
    classes = [r.asDict() for r in class_rows.join(totals, "cls").collect()]
    n_docs = sum(c["n_docs"] for c in classes)
    for c in classes:
        c["prior"] = math.log(c["n_docs"] / n_docs)
        c["unseen"] = math.log(smoothing / (c["n_tokens"] + smoothing * vocabulary))
    denom = F.create_map(*[x for c in classes for x in (F.lit(c["cls"]), F.lit(c["n_tokens"] + smoothing * vocabulary))])
    unseen = F.create_map(*[x for c in classes for x in (F.lit(c["cls"]), F.lit(c["unseen"]))])
    gains = token_counts.select(
        "token", "cls", (F.log((F.col("tc") + smoothing) / denom[F.col("cls")]) - unseen[F.col("cls")]).alias("gain")
    )
    return gains, classes


def predict_activity(names: DataFrame, gains: DataFrame, classes: list[dict]) -> DataFrame:
    """The most likely activity type for each distinct ``name`` of ``names``.

    A class's score is its prior plus, per token, the unseen-token term, plus the gains of the
    tokens seen with it; classes that share no token with the name keep the base score.
    """
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    tokens = distinct.select("name", F.explode(name_tokens("name")).alias("token"))
    n_tokens = distinct.select("name", F.size(name_tokens("name")).alias("n"))
    scored = tokens.join(gains, "token").groupBy("name", "cls").agg(F.sum("gain").alias("g"))
    base = {c["cls"]: (c["prior"], c["unseen"]) for c in classes}
    base_score = lambda cls_col, n: F.create_map(*[x for k, (p, u) in base.items() for x in (F.lit(k), F.lit(p))])[cls_col] + n * F.create_map(*[x for k, (p, u) in base.items() for x in (F.lit(k), F.lit(u))])[cls_col]
    matched = scored.join(n_tokens, "name").select(
        "name", F.struct((base_score(F.col("cls"), F.col("n")) + F.col("g")).alias("score"), F.col("cls")).alias("best")
    ).groupBy("name").agg(F.max("best").alias("best"))
    # The best class without any shared token, per token count: a fixed expression over few classes.
    fallback = None
    for k, (p, u) in sorted(base.items()):
        cand = F.struct((F.lit(p) + F.col("n") * F.lit(u)).alias("score"), F.lit(k).alias("cls"))
        fallback = cand if fallback is None else F.greatest(fallback, cand)
    out = n_tokens.join(matched, "name", "left").select(
        "name", F.greatest(F.coalesce("best", fallback), fallback).alias("_b")
    )
    return out.select("name", F.col("_b.cls").alias("predicted_activity_type"), F.col("_b.score").alias("log_score"))


def fill_activity_types(participants: DataFrame) -> DataFrame:
    """Participant rows with a missing activity type filled from the name-based model.

    If no named row has an activity type there is nothing to learn, and the rows stay unfilled.
    """
    if participants.filter("activity_type IS NOT NULL AND name IS NOT NULL").isEmpty():
        return participants.withColumn("activity_type_predicted", F.lit(False))
    gains, classes = train_activity_model(participants)
    missing = participants.filter(F.col("activity_type").isNull())
    predicted = predict_activity(missing, gains, classes).select("name", "predicted_activity_type")
    joined = participants.join(predicted, "name", "left")
    filled = F.col("activity_type").isNull() & F.col("predicted_activity_type").isNotNull()
    return joined.select(
        *[F.when(filled, F.col("predicted_activity_type")).otherwise(F.col(c)).alias(c) if c == "activity_type" else F.col(c)
          for c in participants.columns],
        filled.alias("activity_type_predicted"),
    )


def alias_candidates(participants: DataFrame, aliases: DataFrame, min_jaccard: float = 0.5, min_shared: int = 2) -> DataFrame:
    """Pairs of ids that likely stand for one institution, with the evidence for each.

    Two kinds of evidence are combined.  By name: ids whose normalised name and country equal
    those of a smaller id are linked to the smallest id of that group (one row per id, never all
    pairs of a group).  By projects: collaborating ids whose project sets overlap with a Jaccard
    index of at least ``min_jaccard`` over at least ``min_shared`` projects, taken from the
    collaboration edge list.  ``known_alias`` tells whether the alias list already links them.
    """
    from grantscope.operators.network import collaboration_edges

    with_id = participants.filter(F.col("part_id").isNotNull())
    spellings = with_id.select("part_id", name_key("name").alias("name_key"), F.col("country")).filter(
        F.col("name_key").isNotNull()
    ).distinct()
    groups = spellings.groupBy("name_key", "country").agg(F.min("part_id").alias("canonical_id"))
    by_name = (
        spellings.join(groups, ["name_key", "country"]).filter(F.col("part_id") != F.col("canonical_id"))
        .select("part_id", "canonical_id").distinct().withColumn("same_name", F.lit(True))
    )
    n_projects = with_id.groupBy("part_id").agg(F.count_distinct("proj_rcn").alias("n"))
    edges = collaboration_edges(with_id)
    overlap = (
        edges.join(n_projects.select(F.col("part_id").alias("org_a"), F.col("n").alias("n_a")), "org_a")
        .join(n_projects.select(F.col("part_id").alias("org_b"), F.col("n").alias("n_b")), "org_b")
        .select(
            F.col("org_b").alias("part_id"), F.col("org_a").alias("canonical_id"), "n_projects",
            (F.col("n_projects") / (F.col("n_a") + F.col("n_b") - F.col("n_projects"))).alias("jaccard"),
        )
    )
    by_projects = overlap.filter((F.col("jaccard") >= min_jaccard) & (F.col("n_projects") >= min_shared)).select(
        "part_id", "canonical_id"
    )
    pairs = by_name.select("part_id", "canonical_id").unionByName(by_projects).distinct()
    firsts = with_id.groupBy("part_id").agg(F.min(name_key("name")).alias("key"), F.min("country").alias("cty"))
    out = (
        pairs.join(by_name, ["part_id", "canonical_id"], "left")
        .join(overlap, ["part_id", "canonical_id"], "left")
        .join(firsts.select("part_id", F.col("key").alias("k1"), F.col("cty").alias("c1")), "part_id")
        .join(firsts.select(F.col("part_id").alias("canonical_id"), F.col("key").alias("k2"), F.col("cty").alias("c2")), "canonical_id")
    )
    a = _aliases(aliases)
    known = a.select(F.col("_alias_id").alias("part_id"), F.col("_canonical_id").alias("_known"))
    out = out.join(known, "part_id", "left")
    return out.select(
        "part_id", "canonical_id",
        F.coalesce("same_name", F.lit(False)).alias("same_name"),
        F.coalesce(F.col("c1") == F.col("c2"), F.lit(False)).alias("same_country"),
        F.coalesce("n_projects", F.lit(0)).alias("n_shared_projects"),
        F.coalesce("jaccard", F.lit(0.0)).alias("jaccard"),
        F.coalesce(F.col("_known") == F.col("canonical_id"), F.lit(False)).alias("known_alias"),
    )


def org_crosswalk(xml_rows: DataFrame, participants: DataFrame) -> DataFrame:
    """Link each XML organisation rcn to the export id it matches in most projects.

    Within a project, an XML organisation and an export row match when their normalised names
    are equal.  ``n_projects`` counts the matched projects, ``n_xml_projects`` the projects the
    XML organisation appears in, ties going to the smaller export id.
    """
    x = xml_rows.filter(F.col("part_rcn").isNotNull()).select(
        F.col("rcn").try_cast("bigint").alias("proj_rcn"), "part_rcn", name_key("part_legal_name").alias("name_key")
    ).filter(F.col("proj_rcn").isNotNull() & F.col("name_key").isNotNull()).distinct()
    c = participants.filter(F.col("part_id").isNotNull()).select(
        "proj_rcn", F.col("part_id").alias("org_id"), name_key("name").alias("name_key")
    ).filter(F.col("name_key").isNotNull()).distinct()
    matches = x.join(c, ["proj_rcn", "name_key"]).select("proj_rcn", "part_rcn", "org_id").distinct()
    per_pair = matches.groupBy("part_rcn", "org_id").agg(F.count(F.lit(1)).alias("n_projects"))
    best = per_pair.groupBy("part_rcn").agg(F.max(F.struct("n_projects", (-F.col("org_id")).alias("neg"))).alias("b"))
    xml_projects = x.select("part_rcn", "proj_rcn").distinct().groupBy("part_rcn").agg(F.count(F.lit(1)).alias("n_xml_projects"))
    return best.join(xml_projects, "part_rcn").select(
        "part_rcn", (-F.col("b.neg")).alias("org_id"), F.col("b.n_projects").alias("n_projects"), "n_xml_projects",
        (F.col("b.n_projects") / F.col("n_xml_projects")).alias("match_share"),
    )
