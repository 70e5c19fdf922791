"""Project XML documents: one ``<project>`` per document, parsed on the executors.

Documents arrive as rows ``(file_name, source, body)``, either from a stored table or from a
folder of files (:func:`read_xml_folder`).  ``from_xml`` parses each body with a declared schema,
so there is no inference pass.  Elements that may repeat are declared as arrays and the first
one is taken, matching "first element in document order"; text keeps its surrounding spaces.
Each body is parsed inside an outer element, which shows whether it has exactly one root and no
text beside it.  Bodies that are not well-formed come back flagged, which feeds the quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscope.functions.parsing import lenient_date, parse_decimal_point
from grantscope.schemas import XML_PROJECT_COLUMNS, XML_ROW_COLUMNS

# With Spark's usual settings a share is 128 MB or 30 small files, so a task reads 2 GB at most.
SHARES_PER_TASK = 16

_TEXT = T.ArrayType(T.StringType())
_CORRUPT = "_corrupt_body"

_ORGANISATION = T.StructType([
    T.StructField("_type", T.StringType()),
    T.StructField("_ecContribution", T.StringType()),
    T.StructField("_terminated", T.StringType()),
    T.StructField("rcn", _TEXT),
    T.StructField("legalName", _TEXT),
    T.StructField("address", T.ArrayType(T.StructType([T.StructField("country", _TEXT)]))),
])
_ASSOCIATIONS = T.StructType([
    T.StructField("call", T.ArrayType(T.StructType([T.StructField("identifier", _TEXT)]))),
    T.StructField("organization", T.ArrayType(_ORGANISATION)),
])
PROJECT_SCHEMA = T.StructType([
    T.StructField("rcn", _TEXT),
    T.StructField("acronym", _TEXT),
    T.StructField("title", _TEXT),
    T.StructField("totalCost", _TEXT),
    T.StructField("startDate", _TEXT),
    T.StructField("endDate", _TEXT),
    T.StructField("relations", T.ArrayType(T.StructType([
        T.StructField("associations", T.ArrayType(_ASSOCIATIONS)),
    ]))),
])
# What the outer element holds: projects, roots of any other name, and text outside of them.
_OUTER = T.StructType([
    T.StructField("project", T.ArrayType(PROJECT_SCHEMA)),
    T.StructField("other", T.ArrayType(T.StringType())),
    T.StructField("stray_text", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "attributePrefix": "_",
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "wildcardColName": "other",
    "valueTag": "stray_text",
}
# What may stand before the root only: the XML declaration and a document type.
_PROLOG = r"^\x{FEFF}?(<\?xml\s[^>]*\?>)?((?:\s|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)*)(<!DOCTYPE\s[^\[>]*(\[[^\]]*\]\s*)?>)?"
# An escaped "<" is kept apart from markup by a private-use character while the text is parsed.
_ESCAPED_LESS_THAN = r"&lt;|&#0*60;|&#x0*3[cC];"
_LESS_THAN = "\ue000"
_CDATA = "<![CDATA["
# A comment or a CDATA section, whichever begins first: each may hold the other's marks.
_SECTION = r"<!--(?s:.*?)-->|<!\[CDATA\[(?s:.*?)\]\]>"


def read_xml_folder(spark: SparkSession, path: str, source: str) -> DataFrame:
    """One row per file of a folder: its name, the given source tag and the whole text.

    Files are read as they are, not unpacked.  Spark gives a task some 30 small files at most; here it
    takes several such shares, so that millions of files do not make as many tasks and output files.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(source).alias("source"),
        F.col("content").cast("string").alias("body"),
    )
    shares = files.rdd.getNumPartitions()
    return files.coalesce(max(shares // SHARES_PER_TASK, 2 * spark.sparkContext.defaultParallelism))


def file_manifest(docs: DataFrame) -> DataFrame:
    """The documents as ``(source, handle)``; the body is never read."""
    return docs.select("source", F.col("file_name").alias("handle"))


def _without_cdata(body: Column) -> Column:
    """Write CDATA sections as ordinary escaped text, so that what looks like markup in them is none."""
    content = lambda section: section.substr(F.lit(len(_CDATA) + 1), F.char_length(section) - len(_CDATA) - 3)
    escapes = (("&", "&amp;"), ("<", _LESS_THAN), (">", "&gt;"))
    escaped = lambda text: reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), escapes, text)
    sections = F.regexp_extract_all(body, F.lit(_SECTION), F.lit(0))

    def joined(piece: Column, i: Column) -> Column:
        section = F.get(sections, i)
        return F.concat(piece, F.when(section.startswith(_CDATA), escaped(content(section))).otherwise(F.coalesce(section, F.lit(""))))

    return F.when(F.contains(body, F.lit(_CDATA)), F.array_join(F.transform(F.split(body, _SECTION), joined), "")).otherwise(body)


def parse_documents(docs: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed project) and ``well_formed`` to each document row."""
    body = F.regexp_replace(F.regexp_replace(_without_cdata(F.col("body")), _PROLOG, "$2"), _ESCAPED_LESS_THAN, _LESS_THAN)
    outer = F.from_xml(F.concat(F.lit("<documents>"), body, F.lit("</documents>")), _OUTER, _OPTIONS)
    # Behind a generator, Spark parses once; otherwise a filter on the result would parse again.
    parsed = docs.select("*", F.explode(F.array(outer)).alias("outer"))
    roots = sum(F.coalesce(F.array_size(f"outer.{name}"), F.lit(0)) for name in ("project", "other"))
    stray = F.coalesce(F.col("outer.stray_text"), F.lit("")).rlike(r"\S")
    ok = F.col(f"outer.{_CORRUPT}").isNull() & (roots == 1) & ~stray
    return parsed.select(
        *docs.columns, _first(F.col("outer.project")).alias("doc"), F.coalesce(ok, F.lit(False)).alias("well_formed")
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """The quarantine: documents that are not well-formed XML."""
    return parsed.filter(~F.col("well_formed")).select("file_name", "source")


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _text(arr: Column) -> Column:
    """The text of the first element, without the tags of elements inside it."""
    return F.translate(F.regexp_replace(_first(arr), "<[^>]*>", ""), _LESS_THAN, "<")


def _flat(arr: Column, field) -> Column:
    """Concatenate ``field(x)`` over the elements of ``arr``, skipping absent ones."""
    return F.flatten(F.filter(F.transform(arr, field), lambda a: a.isNotNull()))


def _project_columns() -> list[Column]:
    doc = F.col("doc")
    associations = _flat(doc["relations"], lambda r: r["associations"])
    calls = _flat(associations, lambda a: a["call"])
    return [
        F.col("source"),
        F.col("file_name").alias("handle"),
        _text(doc["rcn"]).alias("rcn"),
        _text(doc["acronym"]).alias("acro"),
        _text(doc["title"]).alias("title"),
        _text(_flat(calls, lambda c: c["identifier"])).alias("call_id"),
        parse_decimal_point(_first(doc["totalCost"])).alias("total_cost"),
        lenient_date(_first(doc["startDate"])).alias("start_date"),
        lenient_date(_first(doc["endDate"])).alias("end_date"),
    ]


def project_fields(parsed: DataFrame) -> DataFrame:
    """One row of project-level fields per well-formed document, organisations or not.

    A document whose root is not ``project`` has no such fields: they are null.
    """
    return parsed.filter("well_formed").select(*_project_columns())


def organisation_rows(parsed: DataFrame, with_position: bool = False) -> DataFrame:
    """One typed row per ``organization`` of each well-formed document, in document order.

    ``with_position`` keeps ``org_pos``, the element's 0-based position in its document.
    """
    organisations = _flat(
        _flat(F.col("doc.relations"), lambda r: r["associations"]), lambda a: a["organization"]
    )
    exploded = parsed.filter("well_formed").select(
        *_project_columns(), F.posexplode(organisations).alias("org_pos", "org")
    )
    org = F.col("org")
    kind = org["_type"]
    terminated = org["_terminated"]
    rows = exploded.select(
        *XML_PROJECT_COLUMNS,
        _text(org["rcn"]).alias("part_rcn"),
        _text(org["legalName"]).alias("part_legal_name"),
        _text(_flat(org["address"], lambda a: a["country"])).alias("part_country"),
        parse_decimal_point(org["_ecContribution"]).alias("part_contr"),
        F.when(F.coalesce(kind == "coordinator", F.lit(False)), F.lit("Y")).otherwise(F.lit("N")).alias("part_is_coord"),
        F.when(terminated == "true", F.lit(True)).when(terminated == "false", F.lit(False)).alias("part_terminated"),
        "org_pos",
    )
    return rows if with_position else rows.select(*XML_ROW_COLUMNS)
