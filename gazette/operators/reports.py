"""Checks and summaries of a flat table, and lookups of single properties."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.chunks import check_chunks, chunk_of

log = logging.getLogger(__name__)

# Columns shown when looking at the variants of one property.
LOOKUP_COLUMNS = [
    "uprn",
    "address_concat",
    "postcode",
    "source",
    "variant_label",
    "is_primary",
    "classification_code",
    "udprn",
]


def _filter(df: DataFrame, condition: Column | str | None) -> DataFrame:
    """Apply a caller's condition as one separate filter."""
    if condition is None:
        return df
    if isinstance(condition, str):
        condition = F.expr(condition)
    return df.where(condition)


def variant_counts(flat: DataFrame) -> DataFrame:
    return flat.groupBy("uprn").agg(F.count(F.lit(1)).alias("variant_count"))


def flatfile_statistics(flat: DataFrame) -> DataFrame:
    """Properties, variants, and mean, median, min and max variants per property.

    The mean is rounded half up to two places in integer arithmetic; the
    median is exact. An empty table gives zeros.
    """
    return count_statistics(variant_counts(flat))


def count_statistics(counts: DataFrame) -> DataFrame:
    """``flatfile_statistics`` from the variants of each property (uprn, variant_count)."""
    agg = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("variant_count").alias("total"),
        F.median("variant_count").alias("median"),
        F.min("variant_count").alias("lo"),
        F.max("variant_count").alias("hi"),
    )
    n = F.col("n")
    total = F.col("total").cast("bigint")
    mean = F.when(n > 0, F.expr("((cast(total AS BIGINT) * 200 + n) div (n * 2)) / 100.0"))
    return agg.select(
        n.cast("bigint").alias("total_uprns"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("total_variants"),
        F.coalesce(mean, F.lit(0.0)).cast("double").alias("mean_variants"),
        F.coalesce(F.col("median"), F.lit(0.0)).cast("double").alias("median_variants"),
        F.coalesce(F.col("lo"), F.lit(0)).cast("bigint").alias("min_variants"),
        F.coalesce(F.col("hi"), F.lit(0)).cast("bigint").alias("max_variants"),
    )


def variant_uplift(flat: DataFrame) -> DataFrame:
    """Extra variants per property, as a percentage of properties."""
    return count_uplift(variant_counts(flat))


def count_uplift(counts: DataFrame) -> DataFrame:
    """``variant_uplift`` from the variants of each property."""
    agg = counts.agg(F.count("uprn").alias("uprns"), F.coalesce(F.sum("variant_count"), F.lit(0)).alias("rows"))
    uprns, rows = F.col("uprns"), F.col("rows")
    uplift = F.when(uprns > 0, (rows - uprns) / uprns * 100.0).otherwise(F.lit(0.0))
    return agg.select(
        uprns.cast("bigint").alias("uprns"),
        rows.cast("bigint").alias("rows"),
        uplift.cast("double").alias("uplift_percent"),
    )


def uprn_variants(flat: DataFrame, uprn: int, warn: bool = True) -> DataFrame:
    """Every variant of one property, primaries first.

    An unknown uprn gives no rows; with ``warn`` a warning is logged (this
    runs a small lookup; Parquet statistics skip row groups of other uprns
    when the table is sorted by uprn within files).
    """
    rows = flat.where(F.col("uprn") == F.lit(uprn).cast("bigint")).select(*LOOKUP_COLUMNS)
    if warn and rows.limit(1).count() == 0:
        log.warning("uprn %s has no variants in the flat table", uprn)
    return _lookup_order(rows)


def _lookup_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("is_primary").desc(), "source", "variant_label")


def _draw_key(seed: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("uprn").cast("string")))


def _pick_one(candidates: DataFrame, seed: str) -> DataFrame:
    """The single uprn of ``candidates`` with the smallest seeded MD5."""
    return candidates.agg(
        F.min(F.struct(_draw_key(seed).alias("k"), F.col("uprn").alias("uprn")))["uprn"].alias(
            "uprn"
        )
    ).where(F.col("uprn").isNotNull())


def random_uprn(flat: DataFrame, seed: str = "0") -> DataFrame:
    """The variants of one property drawn uniformly over properties.

    The draw is the smallest MD5 of ``seed:uprn``, so it is reproducible and
    does not depend on partitioning, input order or rows per property.
    """
    chosen = _pick_one(flat.select("uprn"), seed)
    rows = flat.join(F.broadcast(chosen), ["uprn"], "left_semi")
    return _lookup_order(rows.select(*LOOKUP_COLUMNS))


def top_uprns(flat: DataFrame, n: int = 100, condition: Column | str | None = None) -> DataFrame:
    """The n properties with the most variants passing the condition."""
    return largest(variant_counts(_filter(flat, condition)), n)


def largest(counts: DataFrame, n: int) -> DataFrame:
    """The n properties with the most variants, from the variants of each."""
    return counts.select("uprn", "variant_count").orderBy(F.col("variant_count").desc(), F.col("uprn").asc()).limit(n)


def random_large_uprn(
    flat: DataFrame, n: int = 100, condition: Column | str | None = None, seed: str = "0"
) -> DataFrame:
    """The variants of one property drawn from the n with the most variants."""
    top = top_uprns(flat, n, condition)
    chosen = _pick_one(top.select("uprn"), seed).join(top, ["uprn"])
    rows = _filter(flat, condition).join(F.broadcast(chosen), ["uprn"])
    return _lookup_order(rows.select(*LOOKUP_COLUMNS, "variant_count"))


def uprn_conservation(distinct: DataFrame, flat: DataFrame) -> DataFrame:
    """Properties lost from, or added to, the flat table.

    Running the result fails if any property with an eligible address is
    missing from the flat table; added ones (known only from delivery points)
    are reported.
    """
    eligible = distinct.select("uprn").distinct().withColumn("_e", F.lit(True))
    output = flat.select("uprn").distinct().withColumn("_f", F.lit(True))
    both = eligible.join(output, ["uprn"], "full")
    status = F.when(F.col("_f").isNull(), F.lit("LOST")).otherwise(F.lit("ADDED"))
    diff = both.where(F.col("_e").isNull() | F.col("_f").isNull()).select(
        "uprn", status.alias("status")
    )
    lost = F.raise_error(
        F.concat(F.lit("property lost from the flat table: uprn "), F.col("uprn").cast("string"))
    )
    # In a filter, as a selected column is not evaluated when rows are only counted.
    return diff.where(F.when(F.col("status") == "LOST", lost).otherwise(F.lit(True)))


def chunk_assignment(tables: dict[str, DataFrame], num_chunks: int) -> DataFrame:
    """The chunk of every distinct non-NULL uprn found in any of the tables.

    Tables without a uprn column (street descriptors) contribute nothing.
    """
    check_chunks(num_chunks)
    uprns = None
    for df in tables.values():
        if "uprn" not in df.columns:
            continue
        col = df.select(F.col("uprn").cast("bigint").alias("uprn"))
        uprns = col if uprns is None else uprns.unionByName(col)
    keys = uprns.where(F.col("uprn").isNotNull()).distinct()
    return keys.select("uprn", chunk_of("uprn", num_chunks).alias("chunk_id"))


def chunk_metrics(spark: SparkSession, flat: DataFrame, num_chunks: int) -> DataFrame:
    """Properties and rows per chunk, exactly one row per chunk id."""
    counts = variant_counts(flat).withColumn("chunk_id", chunk_of("uprn", num_chunks))
    return chunk_totals(spark, counts, num_chunks)


def chunk_totals(spark: SparkSession, counts: DataFrame, num_chunks: int) -> DataFrame:
    """``chunk_metrics`` from the variants of each property and its ``chunk_id``."""
    check_chunks(num_chunks)
    per_chunk = counts.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("uprns"), F.sum("variant_count").alias("rows")
    )
    ids = spark.range(num_chunks).select(F.col("id").cast("int").alias("chunk_id"))
    return ids.join(per_chunk, ["chunk_id"], "left").select(
        "chunk_id",
        F.coalesce(F.col("uprns"), F.lit(0)).cast("bigint").alias("uprns"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def ambiguous_addresses(
    flat: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
) -> DataFrame:
    """Variants whose address several properties of one postcode share.

    Addresses are compared without regard to case and to the length of white space;
    ``properties`` counts those that share one. Rows without a postcode share none.
    Most addresses belong to one property; their rows are left out early, by a hash of
    the address. ``keep`` may store the hashes that several properties have.
    """
    spaces = F.lit(r"(?U)\s+")
    keyed = flat.where(F.col("postcode").isNotNull() & F.col("address_concat").isNotNull()).select(
        "uprn", "postcode", "address_concat", "source", "variant_label", "is_primary",
        F.lower(F.regexp_replace("postcode", spaces, F.lit(""))).alias("_place"),
        F.lower(F.btrim(F.regexp_replace("address_concat", spaces, F.lit(" ")))).alias("_text"),
    )
    keyed = keyed.withColumn("_hash", F.xxhash64("_place", "_text"))
    uprn = F.col("uprn")
    several = keyed.groupBy("_hash").agg((F.min(uprn) < F.max(uprn)).alias("differ"), F.max(uprn.isNull()).alias("unknown"))
    keyed = keyed.join(keep(several.where("differ OR unknown").select("_hash"), "shared_addresses"), "_hash", "left_semi").drop("_hash")
    owners = keyed.select("_place", "_text", "uprn").distinct().groupBy("_place", "_text")
    shared = owners.agg(F.count(F.lit(1)).alias("properties")).where("properties > 1")
    return keyed.join(shared, ["_place", "_text"]).drop("_place", "_text")


def external_references(references: DataFrame, flat: DataFrame) -> DataFrame:
    """Valid identifiers of outside datasets with their property's primary addresses.

    An identifier whose property has no row in the flat table keeps NULL in their place.
    """
    valid = references.where("end_date IS NULL AND source IS NOT NULL AND cross_reference IS NOT NULL AND uprn IS NOT NULL")
    primary = flat.where("is_primary").select("uprn", "postcode", "address_concat")
    joined = valid.select("source", "cross_reference", "uprn").distinct().join(primary, ["uprn"], "left")
    return joined.select("source", "cross_reference", "uprn", "postcode", "address_concat")
