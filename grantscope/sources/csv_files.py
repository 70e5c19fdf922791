"""Semicolon-separated files with a header and decimal commas, read and written with Spark.

Reading keeps every field as text first and types it afterwards, because Spark's own number
parsing does not know decimal commas.  The missing-value policy is a list of tokens applied
after trimming, which covers the three policies of the exports: empty text and ``NA``, empty
text only, or nothing at all.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grantscope.functions.formatting import MISSING_TEXT, export_text
from grantscope.functions.parsing import EMPTY_OR_NA, clean_text, parse_decimal_comma

BYTE_ORDER_MARK = "\ufeff"


def read_semicolon_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
) -> DataFrame:
    """All fields as untyped text, header names cleaned of a byte-order mark.

    ``multi_line`` allows line breaks inside quoted fields; turn it off for large files that
    have none, so that Spark can split one file over several tasks.
    """
    df = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    clean = [c.lstrip(BYTE_ORDER_MARK) for c in df.columns]
    return df.toDF(*clean) if clean != df.columns else df


def typed_field(raw: Column, kind: str, null_tokens: Sequence[str]) -> Column:
    """Turn one text field into a typed column under a missing-value policy."""
    if kind == "decimal":
        return parse_decimal_comma(raw, null_tokens)
    text = clean_text(raw, null_tokens)
    if not null_tokens:
        text = F.coalesce(text, F.lit(""))
    if kind == "string":
        return text
    if kind == "bigint":
        return text.try_cast("bigint")
    if kind == "boolean":
        return F.lower(text).try_cast("boolean")
    if kind == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    raise ValueError(f"unknown field kind {kind!r}")


def select_typed(
    raw: DataFrame,
    fields: Mapping[str, tuple[str, str]],
    null_tokens: Sequence[str] = EMPTY_OR_NA,
) -> DataFrame:
    """Select columns by header name as ``{header: (column, kind)}``; other headers are dropped."""
    return raw.select(
        *[typed_field(F.col(f"`{h}`"), kind, null_tokens).alias(name) for h, (name, kind) in fields.items()]
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, tuple[str, str]],
    null_tokens: Sequence[str] = EMPTY_OR_NA,
    multi_line: bool = True,
) -> DataFrame:
    return select_typed(read_semicolon_csv(spark, path, multi_line), fields, null_tokens)


# Marks for the ends of records and fields: code points that no text may use as characters.
_RECORD_END, _FIELD_END = "\uffff", "\ufffe"
# Long files are split into records in parts of about this size.
PART_BYTES = 256 * 1024


def read_csv_texts(spark: SparkSession, path: str, **labels: str) -> DataFrame:
    """One row per file of a folder: ``file_name``, the given labels and the whole text as ``body``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        *[F.lit(value).alias(name) for name, value in labels.items()],
        F.col("value").alias("body"),
    )


def csv_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Cut whole files into parts of whole records: replaces ``body`` by ``header`` and ``part``.

    ``header`` is the file's first record.  A part has about ``part_bytes``, or one longer record, so a
    long file neither fills a task's memory nor keeps one task busy while others wait.
    """
    others = [f for f in files.schema.fields if f.name != "body"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                body = row["body"][0].as_buffer() or b""
                parts = _whole_records(io.BufferedReader(pa.BufferReader(body)), part_bytes)
                header = next(parts, None)
                for part in parts:
                    texts = [pa.array([text]).cast(pa.string()) for text in (header, part)]
                    yield pa.RecordBatch.from_arrays([*(row[f.name] for f in others), *texts], schema.names)

    schema = StructType([*others, StructField("header", StringType()), StructField("part", StringType())])
    return files.select(*[f.name for f in others], "body").mapInArrow(cut, schema).hint("rebalance")


def _whole_records(lines: Iterable[bytes], part_bytes: int) -> Iterator[bytes]:
    """Join lines to the first record, without empty lines before it, and then to parts of records."""
    found, size, quotes, enough = [], 0, 0, 1
    for line in lines:
        if enough == 1 and not found and not line.removeprefix(BYTE_ORDER_MARK.encode()).strip(b"\r\n"):
            continue
        found.append(line)
        size += len(line)
        quotes += line.count(b'"')
        # After an odd number of quotes the line break belongs to a field.
        if size >= enough and quotes % 2 == 0:
            yield b"".join(found)
            found, size, enough = [], 0, part_bytes
    if found:
        yield b"".join(found)


def csv_records(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Split whole ';' files into records: replaces ``body`` by ``names`` and ``fields``, both arrays.

    ``names`` is the file's own header, so files may order their columns differently.  Text between
    quotes is taken as it is, line breaks included; doubled quotes stand for one.  Lines end in LF or
    CR LF, a byte-order mark may come first, and empty lines are skipped.
    """
    others = [c for c in files.columns if c != "body"]
    header = F.get(_records(F.ltrim("header", F.lit(BYTE_ORDER_MARK))), 0)
    split = csv_parts(files, part_bytes).select(*others, _fields(header).alias("names"), _records(F.col("part")).alias("records"))
    # Spark filters the input of a plain ``explode``, which would split every part a second time.
    exploded = split.select(*others, "names", F.explode_outer("records").alias("record")).where("record IS NOT NULL")
    return exploded.select(*others, "names", _fields(F.col("record")).alias("fields"))


def _records(text: Column) -> Column:
    # Every second piece between quotes is quoted text: only the others hold marks of structure.
    pieces = F.transform(
        F.split(text, '"'),
        lambda piece, i: F.when(i % 2 == 1, piece).otherwise(
            F.replace(F.regexp_replace(piece, "\r?\n", _RECORD_END), F.lit(";"), F.lit(_FIELD_END))
        ),
    )
    return F.filter(F.split(F.array_join(pieces, '"'), _RECORD_END), lambda r: r != "")


def _fields(record: Column) -> Column:
    quoted = lambda f: F.replace(f.substr(F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(F.split(record, _FIELD_END), lambda f: F.when(f.startswith('"'), quoted(f)).otherwise(f))


def named_fields(records: DataFrame, fields: Mapping[str, tuple[str, str]], *others: Column) -> DataFrame:
    """Typed columns of :func:`csv_records` by header name, ``{header: (column, kind)}``, after ``others``.

    Text stays as written; numbers, dates and flags that cannot be read are null, and so are fields
    that the file does not have.
    """
    raw = lambda header: F.get("fields", F.array_position("names", header).cast("int") - 1)
    return records.select(
        *others,
        *[(raw(h) if kind == "string" else typed_field(raw(h), kind, ("",))).alias(c) for h, (c, kind) in fields.items()],
    )


def render_export(df: DataFrame, missing: str = MISSING_TEXT) -> DataFrame:
    """Every column as export text: decimal commas, ``TRUE``/``FALSE``, ``missing`` for null."""
    return df.select(
        *[export_text(F.col(f.name), f.dataType, missing).alias(f.name) for f in df.schema.fields]
    )


def write_semicolon_csv(text_df: DataFrame, path: str) -> None:
    """Write rendered text as ';' files with one header line per part.

    Fields holding ';', '"' or a line break are quoted and inner quotes doubled; surrounding
    spaces are kept.  The output is a folder of part files, written in parallel.
    """
    (
        text_df.write.mode("overwrite")
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# The country code list as exported: header names and the policy of no missing-value tokens.
COUNTRY_CODE_FIELDS = {
    "euCode": ("eu_code", "string"),
    "isoCode": ("iso_code", "string"),
    "name": ("name", "string"),
    "language": ("language", "string"),
}


def read_country_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The country code list from ';' CSV, which may start with a byte-order mark."""
    return read_typed_csv(spark, path, COUNTRY_CODE_FIELDS, null_tokens=())
