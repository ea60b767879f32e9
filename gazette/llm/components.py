"""Connected components of a table of links, for graphs of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.plans.workspace import stage_table


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest member of every linked node's component: (node, root).

    ``links`` has the columns ``a`` and ``b`` of one type, in any order; self
    links name single nodes. In every round each node hangs its larger
    neighbours, then its smaller ones, on the smallest node in reach, so long
    chains shrink quickly. Rounds end when no link changes. Each round's links
    are written to the shared folder, and nothing is gathered by node but a minimum.
    """
    pair = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stage_table(spark, pair(links).distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = stage_table(
            spark,
            both.filter(F.col("b") >= F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b")))
            .distinct(),
            "links",
        )
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = stage_table(
            spark,
            links.join(least, "a").select(F.greatest("b", "root").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b")))
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        mark = now
