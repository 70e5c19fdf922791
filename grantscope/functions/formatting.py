"""Rendering of typed columns as the text of the semicolon-separated export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TEXT = "NA"


def export_text(c: Column, data_type: T.DataType, missing: str = MISSING_TEXT) -> Column:
    """One field as export text.

    Decimals use ',' as decimal mark with all scale digits and no grouping, booleans are
    ``TRUE``/``FALSE``, dates ``yyyy-MM-dd``, integers plain digits and text is unchanged.
    A missing value becomes ``missing``.
    """
    if isinstance(data_type, T.DecimalType):
        text = F.translate(c.cast("string"), ".", ",")
    elif isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(missing))
