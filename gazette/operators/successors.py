"""Trace replaced properties to those that stand in their place today."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_successors(successor: DataFrame, blpu: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The final successors of every property that has a successor.

    A final successor has no successor itself. The links are followed back from the
    final ones, one link a round, so only pairs that belong in the result are held,
    whatever circles the links run in. ``steps`` is the fewest links to a final
    successor, and ``in_blpu`` tells whether it has a property record. A property that
    reaches none gives one row of NULLs. ``keep`` writes the pairs of each round.
    """
    links = keep(
        successor.where("uprn <> successor").select("uprn", F.col("successor").alias("next")).distinct(), "successor_links"
    )
    linked = links.select("uprn").distinct()
    final = links.select(F.col("next").alias("uprn")).distinct().join(linked, ["uprn"], "left_anti")
    latest = final.select("uprn", F.col("uprn").alias("current_uprn"), F.lit(0).alias("steps"))
    found = latest.limit(0)
    while True:
        before = latest.select(F.col("uprn").alias("next"), "current_uprn", F.col("steps") + 1).toDF("next", "current_uprn", "steps")
        reached = links.join(before, ["next"]).select("uprn", "current_uprn", "steps").distinct()
        latest = keep(reached.join(found, ["uprn", "current_uprn"], "left_anti").select("uprn", "current_uprn", "steps"), "reached")
        if latest.isEmpty():
            break
        found = keep(found.union(latest), "successor_pairs")
    there = blpu.select(F.col("uprn").alias("current_uprn")).where("current_uprn IS NOT NULL").distinct().withColumn("_there", F.lit(True))
    return (
        linked.join(found, ["uprn"], "left")
        .join(there, ["current_uprn"], "left")
        .select("uprn", "current_uprn", "steps", F.when(F.col("current_uprn").isNotNull(), F.coalesce("_there", F.lit(False))).alias("in_blpu"))
    )
