"""Parsing of export text: trimming, missing-value tokens, decimal-comma amounts and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of export text.
WHITESPACE = " \t\n\r\f\u000b"

# Missing-value tokens of the project export and of the code lists.
EMPTY_OR_NA = ("", "NA")
# The participant export: only empty text is missing, so Namibia's code NA stays a value.
EMPTY_ONLY = ("",)

AMOUNT_TYPE = "decimal(18,2)"

# A plain signed decimal number once grouping marks are gone and the comma became a point.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A leading calendar date written with '-' or '/' throughout.
_LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: str | Column, null_tokens: Sequence[str] = EMPTY_OR_NA) -> Column:
    """Trim text and turn the given tokens into null; null stays null."""
    t = trimmed(c)
    if not null_tokens:
        return t
    return F.when(~t.isin(list(null_tokens)), t)


def _comma_to_point(c: str | Column) -> Column:
    return F.translate(F.regexp_replace(_col(c), r"\.", ""), ",", ".")


def valid_decimal_comma(c: str | Column) -> Column:
    """True when trimmed decimal-comma text is a plain number, false otherwise, null for null."""
    return _comma_to_point(trimmed(c)).rlike(_PLAIN_DECIMAL)


def parse_decimal_comma(c: str | Column, null_tokens: Sequence[str] = EMPTY_OR_NA) -> Column:
    """Decimal-comma text such as ``1.234.567,8`` to ``decimal(18,2)``.

    Every '.' is a grouping mark and is removed, ',' is the decimal mark.  Missing tokens and
    text that is not a plain signed number give null; values are rounded half up to cents.
    """
    text = clean_text(c, null_tokens)
    number = _comma_to_point(text)
    return F.when(number.rlike(_PLAIN_DECIMAL), number.try_cast(AMOUNT_TYPE))


def parse_decimal_point(c: str | Column) -> Column:
    """Decimal-point text to ``decimal(18,2)``; anything unparsable gives null."""
    return _col(c).try_cast(AMOUNT_TYPE)


def lenient_date(c: str | Column) -> Column:
    """A leading ``yyyy-mm-dd`` or ``yyyy/mm/dd`` date; trailing text is ignored, junk gives null."""
    lead = F.regexp_extract(_col(c), _LEADING_DATE, 1)
    return F.try_to_date(F.translate(lead, "/", "-"), "yyyy-MM-dd")
