"""Checks of the links between record tables, and newest versions of records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.ranks import desc_date_nulls_earliest

#: Each declared link: referring table and column, table and column referred to.
LINKS = (
    ("street_descriptor", "usrn", "street", "usrn"),
    ("lpi", "usrn", "street", "usrn"),
    ("blpu", "parent_uprn", "blpu", "uprn"),
    ("successor", "successor", "blpu", "uprn"),
    ("application_cross_reference", "uprn", "blpu", "uprn"),
    ("lpi", "uprn", "blpu", "uprn"),
    ("delivery_point", "uprn", "blpu", "uprn"),
    ("successor", "uprn", "blpu", "uprn"),
    ("organisation", "uprn", "blpu", "uprn"),
    ("classification", "uprn", "blpu", "uprn"),
)


def link_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every referring key with its number of rows, and whether its target exists.

    Rows are counted by key before the join, so one key of very many rows is
    one row there. A NULL key refers to nothing: ``found`` is NULL.
    """

    def of(table: str, column: str, target: str, key: str) -> DataFrame:
        keys = tables[table].groupBy(F.col(column).cast("bigint").alias("key")).agg(F.count(F.lit(1)).alias("n"))
        there = tables[target].select(F.col(key).cast("bigint").alias("key")).distinct().withColumn("_there", F.lit(True))
        found = F.when(F.col("key").isNotNull(), F.coalesce("_there", F.lit(False)))
        return keys.join(there, ["key"], "left").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"),
            "key", "n", found.alias("found"),
        )

    return reduce(DataFrame.unionByName, [of(*link) for link in LINKS])


def orphan_rows(tables: dict[str, DataFrame], keys: DataFrame, table: str, column: str) -> DataFrame:
    """Whole rows of ``table`` whose target record is absent, with the link's table_name and column_name.

    ``keys`` are those of ``link_keys``. Repeated rows all stay.
    """
    link = (F.col("table_name") == table) & (F.col("column_name") == column)
    absent = keys.where(link & ~F.col("found")).select(F.col("key").alias("_key"))
    rows = tables[table].join(absent, F.col(column).cast("bigint") == F.col("_key"), "left_semi")
    return rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), *tables[table].columns)


def link_audit(keys: DataFrame, links: DataFrame) -> DataFrame:
    """Rows, NULLs and orphans of every link in ``links``, zeros included."""
    total = lambda of: F.coalesce(F.sum(of), F.lit(0)).cast("bigint")
    orphan = ~F.col("found")
    counts = keys.groupBy("table_name", "column_name", "target_table").agg(
        total("n").alias("row_count"),
        total(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"),
        total(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
    )
    return links.join(counts, ["table_name", "column_name", "target_table"], "left").fillna(0)


def latest_versions(full: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Newest version of every record over a full supply and the changes after it.

    The latest update date wins, then the highest ``pro_order``; rows without
    a key are left out. ``deleted`` marks a version that a change deletes;
    ``full_supply_rows`` counts the key's rows in the full supply.
    """
    rows = full.withColumn("_full", F.lit(1)).unionByName(changes.withColumn("_full", F.lit(0)))
    fields = full.columns
    newest = F.struct(
        desc_date_nulls_earliest("last_update_date").alias("d"),
        (-F.coalesce("pro_order", F.lit(0))).alias("o"),
        F.col("_full").alias("f"),
        F.struct(*fields).alias("row"),
    )
    best = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.min(newest).alias("best"), F.sum("_full").cast("bigint").alias("full_supply_rows")
    )
    deleted = F.coalesce((F.col("best.f") == 0) & (F.col("best.row.change_type") == "D"), F.lit(False))
    return best.select("best.row.*", deleted.alias("deleted"), "full_supply_rows")


#: The key of each record table whose rows later supplies change.
RECORD_KEYS = {
    "blpu": "uprn",
    "lpi": "lpi_key",
    "delivery_point": "udprn",
    "organisation": "org_key",
    "classification": "class_key",
}


def current_records(full: DataFrame, changes: DataFrame, key: str | None) -> DataFrame:
    """The newest version of every record that no change deleted.

    Rows without a key cannot be versions of each other and all stay, as do
    those of a table without one (``key`` None).
    """
    if key is None:
        return full.unionByName(changes)
    live = latest_versions(full, changes, key).where(~F.col("deleted")).select(full.columns)
    return live.unionByName(full.where(F.col(key).isNull())).unionByName(changes.where(F.col(key).isNull()))


def release_delta(old: DataFrame, new: DataFrame, keys: tuple[str, ...] = ("uprn", "address_concat")) -> DataFrame:
    """Rows that differ between two releases of a table, with ``change``.

    ADDED and CHANGED rows hold the new release's values, REMOVED ones the old
    one's. ``keys`` name a row in each release; equal rows are left out.
    """
    row = F.struct(*new.columns)
    versions = old.select(*keys, row.alias("row"), F.lit(False).alias("_new")).unionByName(
        new.select(*keys, row.alias("row"), F.lit(True).alias("_new"))
    )
    pairs = versions.groupBy(*keys).agg(
        F.max(F.when(~F.col("_new"), F.col("row"))).alias("old"), F.max(F.when(F.col("_new"), F.col("row"))).alias("new")
    )
    change = (
        F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").when(F.col("old") != F.col("new"), "CHANGED")
    )
    return pairs.select(F.coalesce("new", "old").alias("row"), change.alias("change")).where(
        F.col("change").isNotNull()
    ).select("row.*", "change")
