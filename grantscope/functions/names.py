"""Normalised organisation names, for matching spellings of one institution."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_map() -> tuple[str, str]:
    """Latin letters with diacritics (U+00C0..U+024F) and their base letters, by decomposition."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_map()


def name_key(c: str | Column) -> Column:
    """Upper case, accents folded, punctuation as space, tokens de-duplicated and sorted.

    Word order, case, diacritics and repeated spaces then no longer tell spellings apart.
    """
    col = F.col(c) if isinstance(c, str) else c
    folded = F.translate(F.upper(col), _ACCENTED.upper() + _ACCENTED, _PLAIN.upper() + _PLAIN.upper())
    words = F.split(F.trim(F.regexp_replace(folded, r"[^A-Z0-9]+", " ")), " ")
    tokens = F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))
    return F.when(F.size(tokens) > 0, F.array_join(tokens, " "))


def name_tokens(c: str | Column) -> Column:
    """The tokens of :func:`name_key` as an array (empty for a missing name)."""
    key = name_key(c)
    return F.when(key.isNull(), F.array().cast("array<string>")).otherwise(F.split(key, " "))
