"""Reading and writing ';' CSV with decimal commas, null-token policies and a byte-order mark."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import pytest

from grantscope.functions.parsing import EMPTY_ONLY, EMPTY_OR_NA
from grantscope.plans import batch
from grantscope.sources.csv_files import read_semicolon_csv, read_typed_csv, render_export, write_semicolon_csv

# Made-up rows for the test: one per quoting and missing-value case.
FIELDS = {"id": ("id", "bigint"), "txt": ("txt", "string"), "amt": ("amt", "decimal")}
LINES = [
    "id;txt;amt",
    "1;NA;1234,56",
    "2;;1.234,56",
    '3;"";abc',
    "4; NL ;",
    '5;"a;""b""";1',
    '6;"line',
    'break";2',
]


def _write(folder, bom):
    path = os.path.join(folder, "codes.csv")
    with open(path, "w", encoding="utf-8", newline="\n") as f:
        f.write(("\ufeff" if bom else "") + "\n".join(LINES) + "\n")
    return path


@pytest.mark.parametrize("bom", [False, True])
def test_three_missing_value_policies(spark, scratch, bom):
    path = _write(scratch, bom)
    assert read_semicolon_csv(spark, path).columns == ["id", "txt", "amt"]
    want_amounts = [Decimal("1234.56"), Decimal("1234.56"), None, None, Decimal("1.00"), Decimal("2.00")]
    policies = {
        "empty_or_na": (EMPTY_OR_NA, [None, None, None, "NL", 'a;"b"', "line\nbreak"]),
        "empty_only": (EMPTY_ONLY, ["NA", None, None, "NL", 'a;"b"', "line\nbreak"]),
        "none": ((), ["NA", "", "", "NL", 'a;"b"', "line\nbreak"]),
    }
    for tokens, want_text in policies.values():
        rows = read_typed_csv(spark, path, FIELDS, tokens).orderBy("id").collect()
        assert [r.txt for r in rows] == want_text
        assert [r.amt for r in rows] == want_amounts


def test_export_round_trip(spark, sf_small, scratch):
    text = batch.export_curated_csv(spark, sf_small)
    out = os.path.join(scratch, "export")
    write_semicolon_csv(text, out)
    back = read_semicolon_csv(spark, out)
    assert back.columns == text.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, text.collect()))
    first = open(sorted(glob.glob(f"{out}/part-*.csv"))[0], encoding="utf-8").readline().rstrip("\n")
    assert first == ";".join(text.columns)


def test_export_text_format(spark):
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("a", T.DecimalType(18, 2)), T.StructField("b", T.BooleanType()),
        T.StructField("c", T.DateType()), T.StructField("d", T.LongType()), T.StructField("e", T.StringType()),
    ])
    import datetime as dt

    df = spark.createDataFrame([(Decimal("1200.5"), True, dt.date(2014, 1, 2), 7, "x"), (Decimal("-3"), False, None, None, None)], schema)
    assert [tuple(r) for r in render_export(df).collect()] == [("1200,50", "TRUE", "2014-01-02", "7", "x"), ("-3,00", "FALSE", "NA", "NA", "NA")]
