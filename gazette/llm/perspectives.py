"""Render a dialogue once per participant, each time with that speaker as assistant.

A group conversation teaches a model every role in it: for each participant the
same turns are written with that speaker's turns as the assistant's, the others
as named users, and a mask over the text that the model is to learn. Long
conversations are written in parts; each begins with the instructions given so
far and the turns just before it, which are there to be read, not learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers per rendered part; longer conversations give several parts.
TURNS_PER_PART = 1024
#: Turns of participants before a part that are written again at its start.
CARRIED_TURNS = 16
#: Roles that give instructions and are not a participant to imitate.
NARRATORS = ("system",)


def escape_text(text: Column) -> Column:
    """The text with a backslash in every ``<|``; one backslash less gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escape_name(name: Column) -> Column:
    """The name on one line, with a backslash before every bar and backslash."""
    return F.replace(F.regexp_replace(name, r"([\\|])", r"\\$1"), F.lit("\n"), F.lit("\\n"))


def _render(carried: Column, turns: Column, speaker: Column) -> Column:
    """Text and learned spans of the turns as seen by one speaker; carried turns come first and are not learnt."""
    header = lambda t: (
        F.when(t["speaker"].isin(*NARRATORS), F.concat(F.lit("<|"), t["speaker"], F.lit("|>\n")))
        .when(t["speaker"] == speaker, F.lit("<|assistant|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), escape_name(t["speaker"]), F.lit("|>\n")))
    )
    block = lambda t, learn: F.struct(
        header(t).alias("header"), F.concat(escape_text(t["text"]), F.lit("<|end|>\n")).alias("body"), learn.alias("learn")
    )
    blocks = F.concat(
        F.transform(carried, lambda t: block(t, F.lit(False))), F.transform(turns, lambda t: block(t, t["speaker"] == speaker))
    )
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(a: Column, b: Column) -> Column:
        start = a["at"] + F.length(b["header"])
        end = start + F.length(b["body"])
        span = F.array(F.struct(start.cast("long").alias("start"), (end - 1).cast("long").alias("end")))
        return F.struct(end.cast("long").alias("at"), F.when(b["learn"], F.concat(a["mask"], span)).otherwise(a["mask"]).alias("mask"))

    mask = F.aggregate(blocks, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("mask")), step, lambda a: a["mask"])
    text = F.array_join(F.transform(blocks, lambda b: F.concat(b["header"], b["body"])), "")
    return F.struct(text.alias("text"), mask.alias("mask"))


def _carried(parts: DataFrame, several: DataFrame) -> DataFrame:
    """What every later part of the conversations ``several`` begins with: (in_conv, in_part, carried)."""
    narrated = lambda t: t["speaker"].isin(*NARRATORS)
    last = lambda turns: F.slice(turns, F.greatest(F.lit(1), F.size(turns) - CARRIED_TURNS + 1), CARRIED_TURNS)
    order = Window.partitionBy("conv_id").orderBy("part")
    every, near = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(-CARRIED_TURNS, -1)
    return (
        parts.filter(F.col("part") >= 0)
        .join(several, F.col("conv_id").eqNullSafe(F.col("long_conv")), "left_semi")
        .select(
            "conv_id", "part", F.filter("turns", narrated).alias("told"), last(F.filter("turns", lambda t: ~narrated(t))).alias("said")
        )
        .select(
            F.col("conv_id").alias("in_conv"),
            F.col("part").alias("in_part"),
            F.flatten(F.collect_list("told").over(every)).alias("told"),
            F.flatten(F.collect_list("said").over(near)).alias("said"),
        )
        .select("in_conv", "in_part", F.sort_array(F.concat("told", last(F.col("said")))).alias("carried"))
    )


def rotate(turns: DataFrame) -> DataFrame:
    """One row per conversation, participant and part: (conv_id, speaker, part, n_turns, text, mask).

    Turns are ordered by number, then role and text. A turn that arrived twice
    is used once; a NULL text is an empty turn, a NULL role the speaker
    ``unknown``, and turns without a number form a part of their own (-1).
    ``mask`` holds [start, end) code points of the learned text, up to and with
    the end mark. Parts after the first begin with all earlier turns of narrators
    and the last ``CARRIED_TURNS`` of participants, in order, outside the mask and
    not counted in ``n_turns``. A part in which the speaker is silent has an empty mask.
    Conversations of narrators alone give no rows.
    """
    turns = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-1)).alias("part"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    speakers = (
        turns.filter(~F.col("speaker").isin(*NARRATORS)).select(F.col("conv_id").alias("of"), F.col("speaker")).distinct()
    )
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    carried = _carried(parts, turns.filter(F.col("part") > 0).select(F.col("conv_id").alias("long_conv")).distinct())
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("part") == F.col("in_part"))
    before = F.coalesce(F.col("carried"), F.slice("turns", 1, 0))
    return (
        parts.join(carried, same, "left")
        .join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .withColumn("seen", _render(before, F.col("turns"), F.col("speaker")))
        .select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"), "seen.text", "seen.mask")
    )
