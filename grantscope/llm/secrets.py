"""Credentials in texts, judged by how widely each value is copied across the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.session import stored


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if the given group has enough characters."""

    kind: str
    pattern: str
    value_group: int
    min_length: int
    # Patterns that the value must contain as well.
    holds: tuple[str, ...] = ()


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
)
# Long tokens without any keyword beside them; only their spread over the corpus tells more.
BARE = Rule(
    "bare", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", 0, 24, ("[A-Z]", "[a-z]", "[0-9].*[0-9].*[0-9]")
)

# A credential's document is known by the text up to this many characters around it, without the
# nearest ones: separate documents may quote the same lines of a manual.
AROUND, QUOTED = 400, 60
# Texts with credentials are cut into pieces of this many characters, no fewer than AROUND.
PIECE = 1000
# All runs of three words, overlapping.
THREE_WORDS = r"(?=(\S+\s+\S+\s+\S+))\S+"
# Runs of words kept for each credential, those with the smallest hashes.
MARKS = 8

SPAN = "struct<start: int, rank: int, end: int, kind: string, value: bigint>"
FIELDS = ("start", "rank", "end", "kind", "value")


def secrets(docs: DataFrame, owner: str = "source", example_owners: int = 3) -> DataFrame:
    """Find credentials in ``docs(doc_id, text, <owner>)`` and tell live ones from examples.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``(start, rank, end, kind, live)`` ordered by start, offsets counting characters, end
    exclusive.  Values assigned to a password-like name, access key ids and long hexadecimal
    strings are always listed.  A ``bare`` token, a long mix of digits and both letter cases
    without any such sign, is listed only if it is live.

    A value is an example if at least ``example_owners`` owners have it, each in a document of its
    own: keys from documentation are copied everywhere.  It is ``live`` if fewer do; a credential
    that one owner repeats in many documents stays live, and so does one in a document of which many
    owners hold exact or near copies.  Documents without owner count as one owner.  A null text
    counts as empty.  Repeated rows get a result each.

    Values are compared by hash.  Distinct owners are combined before each shuffle, so a value in
    a third of all documents is counted like any other.
    """
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*(_spans(rank, rule) for rank, rule in enumerate(RULES))).alias("spans"),
        _spans(len(RULES), BARE).alias("bare"),
        "text",
    )
    apart = lambda b: ~F.exists("spans", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    marked = lambda s: F.struct(*(s[c].alias(c) for c in FIELDS), _marks(s["start"], s["end"]).alias("marks"))
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))
    found = found.withColumn("pieces", F.when(F.size("spans") + F.size("bare") > 0, pieces))
    spans = F.transform(F.concat("spans", F.filter("bare", apart)), marked)
    found = stored(
        found.select("row", "doc_id", "owner", spans.alias("spans")),
        "secret-candidates",
    )
    candidates = found.select("row", "owner", F.inline("spans"))
    live = F.col("example").isNull()
    judged = (
        candidates.join(_examples(candidates, example_owners), "value", "left")
        .where(live | (F.col("kind") != BARE.kind))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", live.alias("live")))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans")
    )


def _part(start: Column, length: Column) -> Column:
    """At most ``AROUND`` characters of the text, from the piece they begin in and the next one.

    Counting characters from the start of a long text for each credential would take far longer.
    """
    piece = F.floor(start / PIECE).cast("int")
    near = F.concat(*(F.coalesce(F.get("pieces", piece + i), F.lit("")) for i in (0, 1)))
    return near.substr(start - piece * PIECE + 1, length)


def _marks(start: Column, end: Column) -> Column:
    """Hashes that tell the document around a credential, most of them shared by its near copies."""
    first = F.greatest(start - AROUND, F.lit(0))
    before = _part(first, F.greatest(start - QUOTED - first, F.lit(0)))
    after = _part(end + QUOTED, F.lit(AROUND - QUOTED))
    runs = F.regexp_extract_all(F.concat(before, F.lit(" "), after), F.lit(THREE_WORDS), F.lit(1))
    # Short texts have few runs of words or none, and are known by all that stands there.
    whole = F.xxhash64(_part(first, start - first), _part(end, F.lit(AROUND)))
    hashes = F.array_sort(F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run))))
    return F.slice(F.concat(hashes, F.array(whole)), 1, MARKS)


def _examples(candidates: DataFrame, example_owners: int) -> DataFrame:
    """The values that enough owners have in documents of their own, as ``(value, example)``.

    Places that share a mark belong to one document, named by the smallest first mark among them.
    A document that several owners hold counts for one of them, chosen by hash.
    """
    places = candidates.select("value", "owner", "marks").distinct()
    spread = (
        places.select("value", "owner").distinct().groupBy("value").count()
        .where(F.col("count") >= example_owners).select("value")
    )
    marks = places.join(spread, "value", "left_semi").withColumn("mark", F.explode("marks"))
    named = marks.groupBy("value", "mark").agg(F.min(F.col("marks")[0]).alias("document"))
    documents = marks.join(named, ["value", "mark"]).groupBy("value", "owner", "marks").agg(F.min("document").alias("document"))
    return (
        documents.groupBy("value", "document")
        .agg(F.min_by("owner", F.xxhash64("document", "owner")).alias("owner"))
        .select("value", "owner").distinct()
        .groupBy("value").count()
        .where(F.col("count") >= example_owners)
        .select("value", F.lit(True).alias("example"))
    )


def _spans(rank: int, rule: Rule) -> Column:
    """All matches of a rule with their offsets, as built-in expressions over ``text``.

    Matches and the text between them alternate, so their lengths add up to the offsets.
    """
    gaps = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    group = lambda i: F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(i))
    matches = F.arrays_zip(gaps.alias("gap"), group(0).alias("match"), group(rule.value_group).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        end = begin + F.char_length(m["match"])
        span = F.struct(
            begin.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.xxhash64(m["found"]).alias("value"),
        )
        counts = F.char_length(m["found"]) >= rule.min_length
        for needed in rule.holds:
            counts &= m["found"].rlike(needed)
        return F.struct(
            end.alias("at"),
            F.when(counts, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    # The text after the last match has no match of its own.
    whole = F.filter(matches, lambda m: m["match"].isNotNull())
    found = F.aggregate(whole, start, step, lambda done: done["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(start["spans"])


def redact(docs: DataFrame, spans: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live credential of ``spans``, as ``secrets`` returns them, masked.

    Documents without live credentials pass unchanged.  Overlapping spans are masked as one.  The
    columns of ``docs`` may have any names.
    """
    live = (
        spans.select(F.col("doc_id").alias("live_id"), F.filter("spans", lambda s: s["live"]).alias("live_spans"))
        .where("size(live_spans) > 0")
        .dropDuplicates(["live_id"])
    )
    text = F.col("doc.text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        before = text.substr(done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        joined = s["start"] < done["at"]
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(joined, done["text"]).otherwise(F.concat(done["text"], before, F.lit(mask))).alias("text"),
        )

    rest = lambda done: F.concat(done["text"], text.substr(done["at"] + 1, F.char_length(text)))
    masked = F.when(F.col("live_spans").isNotNull(), F.aggregate("live_spans", start, step, rest)).otherwise(text)
    whole = docs.select(F.struct("*").alias("doc"))
    return whole.join(live, F.col("doc.doc_id") == F.col("live_id"), "left").select(
        *(masked.alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns)
    )
