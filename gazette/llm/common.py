"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.plans.workspace import stage_table

#: A table is broadcast up to this many rows; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """A short stand-in for a text in joins: equal texts have equal keys."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def stage_small_side(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, bool]:
    """Write one side of a join; say whether its counted rows allow a broadcast."""
    staged = stage_table(spark, df, name)
    small = staged.count() <= BROADCAST_ROWS
    return (F.broadcast(staged) if small else staged), small


def covered(spans: Column) -> Column:
    """How many positions the [start, end) structs of a sorted array cover."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        zero,
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"])))
            .cast("long")
            .alias("n"),
            F.greatest(a["end"], s["end"]).cast("long").alias("end"),
        ),
        lambda a: a["n"],
    )
