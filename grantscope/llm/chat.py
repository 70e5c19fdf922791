"""Dialogues as training texts, once from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def _plain(text: str | Column) -> Column:
    """Text in which nothing reads as a mark of this format: ``<|`` and ``|>`` are drawn apart."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def perspectives(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` once per participant, who becomes the assistant.

    Returns ``conv_id``, ``part``, ``speaker``, ``text`` and ``masks``, the character ranges
    ``(start, end)`` that the speaker wrote, end marks included: the parts to learn.  Other
    participants are users who go by their name, and system turns stay system turns.

    Turns are ordered by number, then role and text.  A dialogue is cut at every ``part_turns``-th
    turn number, so no row grows without bound.  Each part is rendered for every participant of the
    whole dialogue, silent there or not, and opens with the dialogue's first system turn.  A turn
    without role is said by the user ``unknown``, who gets no perspective; a null text counts as
    empty; turns without number form a part of their own, with a null number.  A repeated row is a
    repeated turn.  A dialogue in which only the system speaks gives no row.  ``<|`` and ``|>`` in
    texts and names get a space between them, so no text can pass for another's turn.
    """
    said = turns.select(
        F.col("conv_id"),
        F.floor(F.col("turn") / part_turns).alias("part"),
        F.struct(
            "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce(_plain("text"), F.lit("")).alias("text")
        ).alias("said"),
        F.when(F.col("role") != "system", F.col("role")).alias("speaker"),
    )
    system = F.col("said.role") == "system"
    dialogues = said.groupBy("conv_id").agg(
        F.collect_set("speaker").alias("speakers"), F.min(F.when(system, F.col("said"))).alias("opening")
    ).withColumnRenamed("conv_id", "dialogue")
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    opens = F.col("opening").isNotNull() & ~F.array_contains("turns", F.col("opening"))
    parts = parts.join(dialogues, F.col("conv_id").eqNullSafe(F.col("dialogue"))).select(
        "conv_id", "part", F.when(opens, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns")).alias("turns"),
        F.explode("speakers").alias("speaker"),
    )
    own = lambda t: t["role"] == F.col("speaker")
    head = lambda t: (
        F.when(own(t), "<|assistant|>\n")
        .when(t["role"] == "system", "<|system|>\n")
        .otherwise(F.concat(F.lit("<|user "), _plain(t["role"]), F.lit("|>\n")))
    )
    pieces = F.transform(
        "turns",
        lambda t: F.struct(head(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), own(t).alias("own")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("masks"))

    def step(done, piece):
        begin = done["at"] + F.char_length(piece["head"])
        end = begin + F.char_length(piece["body"])
        mask = F.array(F.struct(begin.alias("start"), end.alias("end")))
        masks = F.when(piece["own"], F.concat(done["masks"], mask)).otherwise(done["masks"])
        return F.struct(end.alias("at"), masks.alias("masks"))

    return parts.withColumn("pieces", pieces).select(
        "conv_id",
        "part",
        "speaker",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, step, lambda done: done["masks"]).alias("masks"),
    )
