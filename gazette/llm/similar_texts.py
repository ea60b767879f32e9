"""Join texts whose five-word shingles overlap, by MinHash bands and a full check.

Texts are sketched by MinHash. Bands of the sketch are shuffled by their hash,
and texts that share a band are linked to the first of them. Any two similar
texts thus fall into one group, whose members are then compared on their full
sets of shingles. Large groups are compared block by block, each pair of blocks in
a task of its own, which returns a count per text and not the pairs.
Exact copies are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import stage_small_side, text_key
from gazette.llm.components import connected
from gazette.plans.workspace import stage_table

SHINGLE = 5
ROWS = 6
#: Most texts, and most shingles, of one block.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands that let pairs of this similarity meet with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of five consecutive words, or of all words if fewer."""
    words = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in (text or "").split()], np.uint64)
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _sketch(values: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over the shingles."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(values), 2048):
        least = np.minimum(least, (values[k : k + 2048, None] * factors + shifts).min(axis=0))
    return least


def sketches(docs: DataFrame, bands: int) -> DataFrame:
    """Band hashes of every text that has words: (text_key, bands)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(1)
        factors = draw.integers(0, 2**63, bands * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        shifts = draw.integers(0, 2**63, bands * ROWS, np.uint64)
        mix = draw.integers(0, 2**63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            found = []
            for text in batch.column(1):
                values = shingles(text.as_py())
                rows = (_sketch(values, factors, shifts) >> np.uint64(20)).reshape(bands, ROWS)
                found.append((rows * mix).sum(axis=1, dtype=np.uint64).view(np.int64) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["text_key", "bands"]
            )

    return docs.select("text_key", "text").mapInArrow(run, "text_key string, bands array<long>").filter("bands is not null")


def compare_block(similarity: float, frame: pd.DataFrame) -> pd.DataFrame:
    """Links of the texts of one or two blocks, and the first text each is tied to.

    Within one block all texts are compared, between two only texts of
    different blocks. ``links`` adds up the copies of similar texts.
    """
    frame = frame.drop_duplicates("text_key").sort_values("text_key", ignore_index=True)
    n, sizes = len(frame), frame["shingles"].str.len().to_numpy(np.int64)
    _, columns = np.unique(np.concatenate(frame["shingles"].to_numpy()), return_inverse=True)
    rows = np.repeat(np.arange(n), sizes)
    shared = np.bincount(columns) > 1
    rows, columns = rows[shared[columns]], (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, 4_000_000 // n)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [first, first + width])
        held = np.zeros((n, width), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        common += held @ held.T
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(near, False)
    block = frame["block"].to_numpy()
    if (block != block[0]).any():
        near &= block[:, None] != block
    root = np.arange(n)
    while True:
        lower = np.minimum(root, np.where(near, root, n).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame(
        {"a": frame["text_key"], "b": frame["text_key"].to_numpy()[root], "links": near @ frame["copies"].to_numpy(np.int64)}
    )


def find_similar(
    spark: SparkSession, docs: DataFrame, similarity: float = 0.8, recall: float = 0.9995
) -> DataFrame:
    """Class of every distinct text with words: (text_key, class_id, copies, links).

    Two texts are linked when the Jaccard similarity of their shingle sets
    reaches ``similarity``; a class holds all texts that links join, and is named
    by its smallest doc_id. ``links`` counts the documents linked to a text,
    its own copies aside. NULL and empty texts are in no class.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    texts = stage_table(
        spark,
        keyed.filter(F.col("text").rlike("\\S")).groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "distinct_texts",
    )
    banded = stage_table(spark, sketches(keyed, bands_for(similarity, recall)).dropDuplicates(["text_key"]), "text_sketches")
    placed = banded.select("text_key", F.posexplode("bands").alias("band", "hash"))
    shared = placed.groupBy("band", "hash").agg(F.min("text_key").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    shared, _ = stage_small_side(spark, shared, "shared_bands")
    links = placed.join(shared, ["band", "hash"]).select(F.col("text_key").alias("a"), F.col("leader").alias("b"))
    groups = stage_table(
        spark, connected(spark, links).withColumnsRenamed({"node": "text_key", "root": "group"}).join(texts, "text_key"), "text_groups"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py()).view(np.int64) for t in batch.column("text")]
            yield batch.drop_columns("text").append_column("shingles", pa.array(sets, pa.list_(pa.int64())))

    few = groups.count() <= 200_000
    members = keyed.join(F.broadcast(groups) if few else groups, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    members = stage_table(
        spark,
        members.select("text_key", "group", "copies", "text").mapInArrow(
            cut, "text_key string, group string, copies long, shingles array<long>"
        ),
        "text_shingles",
    )
    sizes = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    sizes, _ = stage_small_side(spark, sizes, "group_blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = (
        members.join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
        .select("*", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    compared = stage_table(
        spark,
        cells.groupBy("group", "low", "high").applyInPandas(
            lambda frame: compare_block(similarity, frame), "a string, b string, links long"
        ),
        "compared_texts",
    )
    roots = connected(spark, compared.select("a", "b")).withColumnsRenamed({"node": "text_key"})
    linked = compared.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    tied = stage_table(spark, texts.join(roots, "text_key", "left").join(linked, "text_key", "left").withColumn("root", F.coalesce("root", "text_key")), "tied_texts")
    names = stage_table(spark, tied.groupBy("root").agg(F.min("first_id").alias("class_id")), "class_names")
    return tied.join(names, "root").select("text_key", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))


def with_classes(spark: SparkSession, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to every row; a text without words is its own class.

    The columns ``text_key``, ``class_id`` and ``n_links`` must not be in ``docs`` yet.
    """
    classes, _ = stage_small_side(spark, classes, "text_classes")
    return (
        docs.withColumn("text_key", text_key(F.col("text")))
        .join(classes, "text_key", "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id"))
        .withColumn("n_links", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long"))
        .drop("text_key", "copies", "links")
    )
