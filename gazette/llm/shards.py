"""Cut a table of texts into shards of nearly equal bytes.

Rows are ordered by a hash of their text, so equal texts lie side by side, then
by a hash of their id. Keys sampled with a chance in proportion to their size
give splitters; the ranges between them are sorted independently, and ranges
that came out overfull get splitters of their own. With the exact bytes of every
range known, each row's place in the whole order follows, and the order is cut
into equal parts. Only ids, sizes and hashes are shuffled, never texts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.plans.workspace import stage_table

#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: Sampled keys per range; their number bounds what reaches Spark's driver.
SAMPLES_PER_RANGE = 20
ROWS_PER_RANGE = 1_000_000
KEY = "array<struct<a:bigint,b:bigint>>"


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), kind)


def _range_of(key: Column, splitters: list[dict]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    bounds = _constant(splitters, KEY)
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at),
    )


def _quantiles(rows: DataFrame, total: int, wanted: int) -> list[dict]:
    """Splitters into ``wanted`` ranges of like size, from size-weighted samples."""
    draw = F.shiftrightunsigned(F.xxhash64("a", "b", F.lit("draw")), 11) / float(1 << 53)
    chance = F.col("size") * (wanted * SAMPLES_PER_RANGE / total)
    keys = sorted({(r["a"], r["b"]) for r in rows.filter(draw < chance).select("a", "b").collect()})
    step = max(1, len(keys) / wanted)
    picked = dict.fromkeys(keys[int(k * step)] for k in range(1, wanted) if k * step < len(keys))
    return [{"a": a, "b": b} for a, b in picked]


def _sizes(rows: DataFrame, splitters: list[dict]) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every range."""
    by = rows.groupBy(_range_of(F.struct("a", "b"), splitters).alias("range"))
    return {
        r["range"]: (r["bytes"], r["n"])
        for r in by.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    }


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give every row of (doc_id, text) a shard and a gapless slot in it.

    Shard sizes differ by no more than the largest row. NULL and empty texts
    take only the bytes of a record. Repeated rows each get a slot of their own.
    An empty table gives an empty result.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = stage_table(
        spark,
        docs.select(
            "doc_id",
            (F.octet_length(body) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("a"),
            F.xxhash64("doc_id").alias("b"),
        ),
        "shard_keys",
    )
    whole = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    total = whole["bytes"] or 1
    wanted = max(4 * shards, whole["n"] // ROWS_PER_RANGE)
    splitters = _quantiles(rows, total, wanted)
    sizes = _sizes(rows, splitters)
    full = [k for k, (size, _) in sizes.items() if size > 3 * total / wanted]
    if full:
        inside = rows.filter(_range_of(F.struct("a", "b"), splitters).isin(full))
        more = _quantiles(inside, sum(sizes[k][0] for k in full), 4 * len(full))
        splitters = sorted(
            {(s["a"], s["b"]): s for s in splitters + more}.values(), key=lambda s: (s["a"], s["b"])
        )
        sizes = _sizes(rows, splitters)

    before, rank = [], []
    size_sum = row_sum = 0
    for k in range(len(splitters) + 1):
        before.append(size_sum)
        rank.append(row_sum)
        size_sum, row_sum = (x + y for x, y in zip((size_sum, row_sum), sizes.get(k, (0, 0)), strict=True))
    inside = Window.partitionBy("range").orderBy("a", "b", "doc_id")
    start = F.get(_constant(before, "array<bigint>"), F.col("range")) + F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = start - F.floor(F.col("size") / 2)
    placed = stage_table(
        spark,
        rows.withColumn("range", _range_of(F.struct("a", "b"), splitters)).select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard"),
            (F.get(_constant(rank, "array<bigint>"), F.col("range")) + F.row_number().over(inside) - 1).alias("rank"),
        ),
        "shard_places",
    )
    first = {r["shard"]: r["rank"] for r in placed.groupBy("shard").agg(F.min("rank").alias("rank")).collect()}
    firsts = _constant([first.get(k, 0) for k in range(shards)], "array<bigint>")
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.get(firsts, F.col("shard"))).alias("slot")
    )
