"""Find benchmark passages inside documents by a prefix-filtered join.

A passage is shared when ten consecutive words of a benchmark item (or a whole
shorter item) stand in a document. Words are ordered by how rare they are in
the documents. Each ten-word window is looked up by its rarest word only: a
document without that word cannot hold the window. Neighbouring windows mostly
share their rarest word, so an item needs few such anchors. Where an anchor
meets a document, the words around it are compared one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import covered, stage_small_side, text_key
from gazette.plans.workspace import stage_table

WINDOW = 10


def words_of(text: Column) -> Column:
    """Lower-case (A to Z) words of digits, letters and all non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def _anchors(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rarest word of every window of every item, with the words around it."""
    items = stage_table(spark, items, "benchmark_words")
    vocabulary, _ = stage_small_side(
        spark, items.select(F.explode("words").alias("word")).distinct(), "benchmark_vocabulary"
    )
    counts = (
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .join(vocabulary, "word")
        .groupBy("word")
        .count()
    )
    placed = items.select("item", "words", F.posexplode("words").alias("at", "word"))
    size, last = F.size("words"), F.size("words") - WINDOW
    rank = F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "at")
    windows = F.sequence(
        F.greatest(F.lit(0), F.col("at") - WINDOW + 1), F.greatest(F.lit(0), F.least("at", last))
    )
    chosen = (
        placed.join(counts, "word", "left")
        .select("item", rank.alias("rank"), F.explode(windows).alias("window"))
        .groupBy("item", "window")
        .agg(F.min("rank").alias("rank"))
        .select("item", F.col("rank.word").alias("anchor"), F.col("rank.at").alias("at"))
        .distinct()
    )
    near = WINDOW - 1
    before = F.slice("words", F.greatest(F.lit(1), F.col("at") - near + 1), F.least("at", F.lit(near)))
    return chosen.join(items, "item").select(
        "item",
        "anchor",
        F.when(F.col("at") > 0, F.reverse(before)).otherwise(F.array().cast("array<string>")).alias("before"),
        F.slice("words", F.col("at") + 2, near).alias("after"),
        F.least(size, F.lit(WINDOW)).alias("need"),
    )


def _matching(ours: Column, theirs: Column) -> Column:
    """How many leading words two arrays share."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first = F.array_position(same, F.lit(False))
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("long")


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text_key) that hold benchmark passages.

    Returns one row per such document with ``n_hit``, the words inside any
    shared passage, and ``items``, the sorted ids of the items found. Items
    and documents that are NULL or hold no words match nothing; repeated
    rows give one result; NULL item ids count as no item but their passages
    are found.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("item", F.struct("item_id", F.md5(F.array_join("words", " ").cast("binary")).alias("k")))
        .select("item", "words")
    )
    anchors, small = stage_small_side(spark, _anchors(spark, docs, items), "benchmark_anchors")
    near = WINDOW - 1
    placed = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words")
    ).select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word"))
    shift = F.lit(0)
    if not small:  # the rows of a shuffle carry only the words around the anchor
        placed = placed.select(
            "doc_id", "text_key", "at", "word",
            F.slice("words", F.greatest(F.lit(1), F.col("at") - near + 1), 2 * near + 1).alias("words"),
        )
        shift = F.greatest(F.lit(0), F.col("at") - near)
    here = F.col("at") - shift
    beside = (
        (F.col("need") == 1)
        | (F.get("words", here + 1) == F.get("after", F.lit(0)))
        | (F.get("words", here - 1) == F.get("before", F.lit(0)))
    )
    ours_before = F.when(
        here > 0, F.reverse(F.slice("words", F.greatest(F.lit(1), here - near + 1), F.least(here, F.lit(near))))
    ).otherwise(F.array().cast("array<string>"))
    met = placed.join(anchors, (F.col("word") == F.col("anchor")) & beside).select(
        "doc_id", "text_key", "item.item_id", "need", "at",
        _matching(ours_before, F.col("before")).alias("left"),
        _matching(F.slice("words", here + 2, near), F.col("after")).alias("right"),
    )
    long_enough = F.col("left") + F.col("right") + 1 >= F.col("need")
    span = F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right") + 1).alias("end"))
    # Kept out of a filter, which Spark would move into the join and so slow down every word's lookup.
    return (
        met.groupBy("doc_id", "text_key")
        .agg(
            F.sort_array(F.collect_set(F.when(long_enough, span))).alias("spans"),
            F.sort_array(F.collect_set(F.when(long_enough, F.col("item_id")))).alias("items"),
        )
        .filter(F.size("spans") > 0)
        .select("doc_id", "text_key", covered(F.col("spans")).alias("n_hit"), "items")
    )


def with_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of (doc_id, text, ...) with its number of words and what was found in it.

    ``n_hit`` and ``items`` are NULL for documents without a shared passage. The
    columns ``n_words``, ``n_hit``, ``items`` and ``text_key`` must not be in ``docs`` yet.
    """
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    counted = docs.withColumns(
        {"n_words": F.size(words_of(F.col("text"))).cast("long"), "text_key": text_key(F.col("text"))}
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return counted.join(found, same, "left").drop("found_id", "found_key", "text_key")
