"""Local authority addresses: rendering, eligibility and the shared address base."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.ranks import (
    CURRENT_STATUSES,
    STATUS_RANKS,
    asc_nulls_last,
    desc_date_nulls_earliest,
    status_rank,
)
from gazette.functions.text import base_address, base_parts, floor_word, part_of
from gazette.operators.best import first_per_key
from gazette.operators.properties import hierarchy_level_of, with_parent_flag
from gazette.operators.streets import with_street_names

ELIGIBLE_STATUSES: tuple[int, ...] = tuple(STATUS_RANKS)
NON_POSTAL_FLAG = "N"

# Columns of the address base, in order.
ADDRESS_BASE_COLUMNS = [
    "uprn",
    "lpi_key",
    "language",
    "logical_status",
    "official_flag",
    "start_date",
    "end_date",
    "last_update_date",
    "postcode",
    "blpu_state",
    "postal_address_code",
    "parent_uprn",
    "hierarchy_level",
    "level",
    "street_description",
    "locality_name",
    "town_name",
    "base_address",
    "status_rank",
]

# Columns of a distinct address, in order.
DISTINCT_ADDRESS_COLUMNS = [
    "uprn",
    "base_address",
    "postcode",
    "logical_status",
    "official_flag",
    "blpu_state",
    "postal_address_code",
    "parent_uprn",
    "hierarchy_level",
    "start_date",
    "end_date",
    "last_update_date",
    "status_rank",
]

# The attributes an address passes on to the variants built from it.
ADDRESS_ATTRIBUTES = [
    "postcode",
    "logical_status",
    "official_flag",
    "blpu_state",
    "postal_address_code",
    "parent_uprn",
    "hierarchy_level",
]


def with_components(lpi: DataFrame) -> DataFrame:
    """Add sao_part, pao_part and base_parts to lpi rows."""
    return (
        lpi.withColumn("sao_part", part_of("sao"))
        .withColumn("pao_part", part_of("pao"))
        .withColumn("base_parts", base_parts(F.col("sao_part"), F.col("pao_part")))
    )


def address_components(lpi: DataFrame) -> DataFrame:
    """The rendered inner part, outer part and both together, per lpi_key."""
    return with_components(lpi).select("lpi_key", "sao_part", "pao_part", "base_parts").distinct()


def _eligible_status():
    return F.col("logical_status").isin(*ELIGIBLE_STATUSES)


def _postal_property():
    return ~F.col("addressbase_postal").eqNullSafe(NON_POSTAL_FLAG)


def eligible_addresses(lpi: DataFrame, blpu: DataFrame) -> DataFrame:
    """Addresses of status 1, 3, 6 or 8 on properties not flagged non-postal."""
    properties = blpu.where(_postal_property()).select("uprn", "addressbase_postal")
    return (
        lpi.where(_eligible_status())
        .select("lpi_key", "uprn", "language", "logical_status")
        .join(properties, ["uprn"])
        .select("lpi_key", "uprn", "language", "logical_status", "addressbase_postal")
    )


def address_base(
    lpi: DataFrame,
    blpu: DataFrame,
    street_descriptor: DataFrame,
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> DataFrame:
    """Each eligible address with its property's attributes and rendered text.

    Addresses are rendered before they meet their properties, so a very large
    property's texts are not all made by one task. With ``keep`` the properties are
    written first.

    One row per eligible lpi row, repeats kept. Hierarchy levels are taken over
    all blpu rows before the postal filter.
    """
    attributes = with_parent_flag(
        blpu.where(_postal_property()).select(
            "uprn",
            F.col("postcode_locator").alias("postcode"),
            "blpu_state",
            F.col("addressbase_postal").alias("postal_address_code"),
            "parent_uprn",
        ),
        blpu,
    ).select(
        "uprn",
        "postcode",
        "blpu_state",
        "postal_address_code",
        "parent_uprn",
        hierarchy_level_of().alias("hierarchy_level"),
    )
    properties = keep(attributes, "property_attributes")
    addresses = with_components(
        lpi.where(_eligible_status()).select(
            "uprn",
            "lpi_key",
            "language",
            "logical_status",
            "official_flag",
            "start_date",
            "end_date",
            "last_update_date",
            "level",
            "usrn",
            *[f"{p}_{c}" for p in ("sao", "pao") for c in (
                "text", "start_number", "start_suffix", "end_number", "end_suffix")],
        )
    )
    named = with_street_names(addresses, street_descriptor, ("street_description", "locality_name", "town_name"))
    rendered = named.withColumn(
        "base_address",
        base_address(
            F.col("base_parts"),
            F.col("street_description"),
            F.col("locality_name"),
            F.col("town_name"),
        ),
    ).withColumn("status_rank", status_rank())
    return rendered.join(properties, ["uprn"]).select(*ADDRESS_BASE_COLUMNS)


def non_empty_addresses(base: DataFrame) -> DataFrame:
    """Non-empty rendered addresses with status and dates, repeats kept."""
    return base.where(F.col("base_address").isNotNull() & (F.col("base_address") != "")).select(*DISTINCT_ADDRESS_COLUMNS)


def distinct_addresses(base: DataFrame) -> DataFrame:
    """Distinct non-empty rendered addresses per property, with status and dates."""
    return non_empty_addresses(base).distinct()


def best_current_address(distinct: DataFrame) -> DataFrame:
    """Each property's best approved, alternative or provisional address."""
    payload = [
        "base_address",
        "postcode",
        "logical_status",
        "official_flag",
        "blpu_state",
        "postal_address_code",
        "parent_uprn",
        "hierarchy_level",
        "status_rank",
        "last_update_date",
    ]
    current = distinct.where(F.col("logical_status").isin(*CURRENT_STATUSES))
    return first_per_key(
        current,
        ["uprn"],
        [
            "status_rank",
            desc_date_nulls_earliest("last_update_date"),
            "base_address",
            *asc_nulls_last("official_flag"),
        ],
        payload=payload,
    )


def with_floor_level(base: DataFrame) -> DataFrame:
    """Address base rows with a level and a non-empty address, plus level_word."""
    return base.where(
        F.col("level").isNotNull()
        & F.col("base_address").isNotNull()
        & (F.col("base_address") != "")
    ).withColumn("level_word", floor_word("level"))


def floor_level(base: DataFrame) -> DataFrame:
    """The floor word read from each eligible address's free-text level."""
    return with_floor_level(base).select("lpi_key", "level", "level_word")
