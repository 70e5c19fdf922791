"""Code lists: countries, activity types, funding schemes and programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.parsing import EMPTY_OR_NA, clean_text
from grantscope.operators.building import repair_city_country
from grantscope.rules import DIMENSION_LANGUAGE
from grantscope.session import broadcast_if_small


def _clean(df: DataFrame, columns: list[str], null_tokens=EMPTY_OR_NA) -> DataFrame:
    return df.select(*[clean_text(c, null_tokens).alias(c) for c in columns])


def country_dimension(countries: DataFrame, language: str = DIMENSION_LANGUAGE) -> DataFrame:
    """Countries of one language read with no missing tokens: null is '', text is trimmed."""
    cols = ["eu_code", "iso_code", "name", "language"]
    clean = countries.select(*[F.coalesce(clean_text(c, ()), F.lit("")).alias(c) for c in cols])
    return clean.filter(F.col("language") == language).orderBy("name", "eu_code")


def code_title_dimension(codes: DataFrame, language: str = DIMENSION_LANGUAGE) -> DataFrame:
    """A ``(code, title, language)`` list of one language, sorted by code."""
    clean = _clean(codes, ["code", "title", "language"])
    return clean.filter(F.col("language") == language).orderBy(F.asc_nulls_last("code"))


def programme_dimension(programmes: DataFrame) -> DataFrame:
    """All programme rows, trimmed, with empty and ``NA`` text as null."""
    return _clean(programmes, ["code", "framework", "title", "short_title", "language"])


def organisation_dimension(participants: DataFrame, aliases: DataFrame) -> DataFrame:
    """One settled name, place and type per organisation id, with a label that is never missing.

    Each attribute is settled on its own: the value found in most projects, of several the first in
    code-point order.  ``canonical_id`` is the id that stands for the institution in ``aliases``.
    """
    attributes = ["name", "short_name", "activity_type", "country", "city"]
    rows = repair_city_country(participants.filter(F.col("part_id").isNotNull()))
    # Missing values are counted too, so organisations without any value stay.
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]
    values = (
        rows.select("part_id", "proj_rcn", F.explode(F.array(*pairs)).alias("pair")).select("part_id", "proj_rcn", "pair.*")
        .distinct().groupBy("part_id", "attribute", "value").agg((-F.count(F.lit(1))).alias("rank"))
    )
    settled = lambda a: F.min(F.when((F.col("attribute") == a) & F.col("value").isNotNull(), F.struct("rank", "value")))["value"]
    found = values.groupBy("part_id").agg(*[settled(a).alias(a) for a in attributes])
    canonical = broadcast_if_small(aliases.select("part_id", "canonical_id"))
    return found.join(canonical, "part_id", "left").select(
        "part_id", F.coalesce("canonical_id", "part_id").alias("canonical_id"),
        F.coalesce("short_name", "name", F.col("part_id").cast("string")).alias("label"), *attributes,
    )


def _titles(dim: DataFrame, code: str, title: str, out: str) -> DataFrame:
    one = dim.filter(F.col(code).isNotNull()).groupBy(F.col(code).alias(f"_{out}_code")).agg(F.min(title).alias(out))
    return broadcast_if_small(one)


def add_labels(curated: DataFrame, activity: DataFrame, country: DataFrame, scheme: DataFrame) -> DataFrame:
    """Add ``activity_title``, ``country_name`` and ``scheme_title``; one title per code."""
    out = curated
    for dim, key, code, title, name in (
        (activity, "activity_type", "code", "title", "activity_title"),
        (country, "country", "eu_code", "name", "country_name"),
        (scheme, "funding_scheme", "code", "title", "scheme_title"),
    ):
        t = _titles(dim, code, title, name)
        out = out.join(t, out[key] == t[f"_{name}_code"], "left").drop(f"_{name}_code")
    return out.select(*curated.columns, "activity_title", "country_name", "scheme_title")
