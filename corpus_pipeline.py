"""From raw documents to token ids: filter, deduplicate, decontaminate, mask, encode.

Every stage takes ``(spark, docs, folder)`` and returns the documents that it keeps,
with all their columns; the last returns token ids. ``run`` writes each stage's
result as Parquet in the folder that ``spark.checkpoint.dir`` names and gives it to
the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm import decontamination, pieces, private_data, quality_rules, similar_texts
from gazette.plans.workspace import stage_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the weighed quality rules find good."""
    return quality_rules.judge(spark, docs, into="_quality").filter("_quality.kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies.

    Texts without words are no copies of each other and all stay. Rows that
    repeat an id and its text are one document.
    """
    key = similar_texts.text_key(F.col("text"))
    classes = similar_texts.find_similar(spark, docs).select(F.col("text_key").alias("_key"), F.col("class_id").alias("_class"))
    classes, _ = similar_texts.stage_small_side(spark, classes, "text_classes")
    placed = docs.withColumn("_key", key).join(classes, "_key", "left")
    chosen = placed.filter(F.col("_class").isNull() | F.col("doc_id").eqNullSafe(F.col("_class")))
    return chosen.dropDuplicates(["doc_id", "_key"]).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_passages(spark, docs.select("doc_id", "text"), benchmark)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_found"))
    found, _ = similar_texts.stage_small_side(spark, found, "texts_with_passages")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (similar_texts.text_key(F.col("text")) == F.col("_found"))
    return docs.join(found, same, "left_anti")


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, as in ``[EMAIL]``, and update the length."""
    found = private_data.annotate(spark, docs)
    text = private_data.masked(F.col("text"), F.col("private"))
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.size("private") == 0, F.col("n_chars")).otherwise(length))
    return changed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, by the model in the folder TOKENIZER_DIR."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("similar texts", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", mask_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
