"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm import (
    decontamination,
    hard_negatives,
    language_id,
    perspectives,
    phrases,
    pieces,
    private_data,
    quality_model,
    quality_rules,
    secret_scan,
    shards,
    similar_texts,
)
from gazette.llm import main_text as layouts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = private_data.annotate(spark, docs, keep_text=False)
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in private_data.KINDS],
        F.sha2(private_data.listed(F.col("known")), 256).alias("base_sha256"),
        private_data.listed(F.col("private")).alias("spans"),
    )


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24, cut by bytes, and its slot in the shard."""
    docs = _table(spark, folder, "documents")
    return shards.assign_shards(spark, docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and the verdict of the weighed quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    measured = quality_rules.judge(spark, docs, keep_text=False)
    q = F.col("quality")
    return measured.select(
        "doc_id",
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        q["failed"].alias("base_failed"),
        q["kept"].alias("kept"),
        q["probability"].alias("probability"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(spark, docs, _table(spark, folder, "benchmark"))
    return decontamination.with_passages(docs, found).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )

def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return layouts.extract(spark, pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def text_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(_table(spark, folder, "documents"), model_file).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the main kinds and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    main = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"].isin(*main))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in main],
        F.sha2(private_data.listed(known), 256).alias("base_sha256"),
        private_data.listed(F.col("spans")).alias("spans"),
    )


def similar_texts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    classes = similar_texts.find_similar(spark, docs)
    return similar_texts.with_classes(spark, docs, classes).select("doc_id", "class_id", "n_links")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by text and page classifiers trained together."""
    return quality_model.score(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return perspectives.rotate(_table(spark, folder, "conversations"))


def negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of all labels moved on by one."""
    vectors = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(spark, vectors, F.col("vec_id") % 100 == 0, label)


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    apart = language_id.held_out(F.col("doc_id"))
    languages = language_id.learn(spark, docs.filter(~apart))
    return language_id.predict(spark, docs.select("doc_id", "text"), languages).select(
        "doc_id", apart.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.share").alias("score")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two to four words of every language."""
    return phrases.mine_phrases(spark, _table(spark, folder, "documents"))
