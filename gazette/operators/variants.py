"""The four variant generators: local authority, business, postal and floor level.

Each returns rows of the shared variant schema (``gazette.schemas.VARIANT_DDL``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.ranks import (
    asc_nulls_last,
    desc_date_nulls_earliest,
    status_label,
)
from gazette.functions.text import delivery_address as render_delivery_address
from gazette.functions.text import DELIVERY_FIELDS, gaz_trim, has_text
from gazette.operators.addresses import ADDRESS_ATTRIBUTES, with_floor_level
from gazette.operators.best import first_per_key
from gazette.operators.overlaps import best_overlapping
from gazette.schemas import VARIANT_SCHEMA


def to_variant_schema(df: DataFrame, **values: Column) -> DataFrame:
    """Select the variant columns in order, typed; missing ones become typed NULLs."""
    cols = []
    for field in VARIANT_SCHEMA.fields:
        if field.name in values:
            c = values[field.name]
        elif field.name in df.columns:
            c = F.col(field.name)
        else:
            c = F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def lpi_variants(distinct: DataFrame) -> DataFrame:
    """One variant per distinct eligible address, labelled by status."""
    return to_variant_schema(
        distinct,
        raw_address=F.col("base_address"),
        source=F.lit("LPI"),
        variant_label=status_label(),
        is_primary=F.coalesce(F.col("logical_status") == 1, F.lit(False)),
    )


def business_names(organisation: DataFrame) -> DataFrame:
    """Trading and legal names unpivoted, trimmed, blanks dropped.

    The legal name is kept only when it differs from the trading name
    (case-sensitive) or there is no trading name.
    """
    trading = gaz_trim("organisation")
    legal = gaz_trim("legal_name")
    keep_trading = trading.isNotNull() & (trading != "")
    keep_legal = (
        legal.isNotNull() & (legal != "") & (trading.isNull() | (trading != legal))
    )
    names = F.array(
        F.struct(
            F.lit("ORGANISATION").alias("name_source"),
            F.when(keep_trading, trading).alias("name_value"),
        ),
        F.struct(
            F.lit("LEGAL_NAME").alias("name_source"),
            F.when(keep_legal, legal).alias("name_value"),
        ),
    )
    return (
        organisation.select(
            "uprn", "org_key", "start_date", "end_date", F.inline(names)
        )
        .where(F.col("name_value").isNotNull())
        .select("uprn", "org_key", "name_source", "name_value", "start_date", "end_date")
    )


def _named_address(name: str = "name_value", address: str = "base_address") -> Column:
    return gaz_trim(F.concat(F.col(name), F.lit(" "), F.col(address)))


def _business_label(prefix: str) -> Column:
    return (
        F.when(F.col("name_source") == "ORGANISATION", F.lit(prefix))
        .otherwise(F.lit(f"{prefix}_LEGAL"))
    )


def business_current_variants(names: DataFrame, best_current: DataFrame) -> DataFrame:
    """Each open name before its property's best current address."""
    current = names.where(F.col("end_date").isNull()).select("uprn", "name_source", "name_value")
    joined = current.join(
        best_current.select("uprn", "base_address", *ADDRESS_ATTRIBUTES), ["uprn"]
    )
    return to_variant_schema(
        joined,
        raw_address=_named_address(),
        source=F.lit("ORGANISATION"),
        variant_label=_business_label("BUSINESS_CURRENT"),
        is_primary=F.lit(False),
    )


# Sort keys of an address when choosing one for a business name.
def _address_preference() -> list[Column | str]:
    return [
        "status_rank",
        desc_date_nulls_earliest("last_update_date"),
        "base_address",
        *asc_nulls_last("official_flag"),
    ]


def _day_key(c: str) -> Column:
    """A non-NULL join key of a nullable date."""
    return F.coalesce(F.unix_date(F.col(c)), F.lit(-(10**9)))


def _lazy(df: DataFrame, name: str) -> DataFrame:
    return df


def business_historical_variants(
    names: DataFrame,
    distinct: DataFrame,
    keep=_lazy,
) -> DataFrame:
    """Each ended name before the address of its property that best fits its dates.

    An address whose dates overlap the name's wins; otherwise the best address
    by status and update date is still used. The choice depends only on the
    property and the name's dates, so it is made once per distinct
    (uprn, start_date, end_date) of the names and joined back. Addresses are
    first reduced to the best per (uprn, start_date, end_date), which cannot
    change the winner.

    At a site with many names, names and addresses meet by spans of days
    (``gazette.operators.overlaps``), so it costs little more per row than any other.
    The candidates feed both the choice and the final join; ``keep`` may compute
    them once.
    """
    ended = names.where(F.col("end_date").isNotNull())
    name_keys = ended.select(
        "uprn",
        F.col("start_date").alias("from_date"),
        F.col("end_date").alias("to_date"),
    ).distinct()
    payload = ["base_address", *ADDRESS_ATTRIBUTES, "status_rank", "last_update_date"]
    candidates = keep(
        first_per_key(
            distinct.join(name_keys.select("uprn").distinct(), ["uprn"], "left_semi"),
            ["uprn", "start_date", "end_date"],
            _address_preference(),
            payload=payload,
        ),
        "historical_candidates",
    )
    order_columns = ["status_rank", "last_update_date", "base_address", "official_flag"]
    chosen = best_overlapping(name_keys, candidates, "uprn", _address_preference(), order_columns, keep)
    picked = chosen.select(
        "uprn",
        _day_key("from_date").alias("_ns"),
        "to_date",
        _day_key("start_date").alias("_as"),
        _day_key("end_date").alias("_ae"),
    ).join(
        candidates.select(
            "uprn",
            _day_key("start_date").alias("_as"),
            _day_key("end_date").alias("_ae"),
            "base_address",
            *ADDRESS_ATTRIBUTES,
        ),
        ["uprn", "_as", "_ae"],
    )
    joined = ended.withColumn("_ns", _day_key("start_date")).join(
        picked.withColumnRenamed("to_date", "end_date"), ["uprn", "_ns", "end_date"]
    )
    return to_variant_schema(
        joined.select("uprn", "name_source", "name_value", "base_address", *ADDRESS_ATTRIBUTES),
        raw_address=_named_address(),
        source=F.lit("ORGANISATION"),
        variant_label=_business_label("BUSINESS_HISTORICAL"),
        is_primary=F.lit(False),
    )


def business_variants(current: DataFrame, historical: DataFrame) -> DataFrame:
    """Current and historical business variants with a non-empty address."""
    both = current.unionByName(historical)
    return both.where(F.col("raw_address").isNotNull() & (F.col("raw_address") != ""))


def delivery_address(delivery_point: DataFrame) -> DataFrame:
    """Each delivery point rendered as one address line."""
    return delivery_point.select(
        "uprn", "udprn", "postcode", render_delivery_address().alias("raw_address")
    )


def delivery_variants(delivery_point: DataFrame) -> DataFrame:
    """A DELIVERY variant for every point with a postcode and an address.

    No eligibility filter applies and ended points count.
    """
    # Asked of the fields, so that no address is rendered twice: to test it and to return it.
    usable = delivery_point.where(F.col("postcode").isNotNull() & has_text(*DELIVERY_FIELDS))
    return to_variant_schema(
        delivery_address(usable),
        source=F.lit("DELIVERY_POINT"),
        variant_label=F.lit("DELIVERY"),
        is_primary=F.lit(False),
    )


def level_variants(base: DataFrame) -> DataFrame:
    """The floor word before the address, for addresses with a usable level."""
    levelled = with_floor_level(base).where(F.col("level_word").isNotNull())
    return to_variant_schema(
        levelled.select("uprn", "postcode", "level_word", "base_address"),
        raw_address=_named_address("level_word", "base_address"),
        source=F.lit("CUSTOM_LEVEL"),
        variant_label=F.lit("CUSTOM_LEVEL"),
        is_primary=F.lit(False),
    )
