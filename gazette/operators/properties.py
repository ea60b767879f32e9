"""Per-property attributes: hierarchy, best delivery point, best classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.ranks import asc_nulls_last, first_if, recency_keys
from gazette.operators.best import first_per_key

# The classification scheme preferred for a property's code.
PREFERRED_CLASS_SCHEME = "National Gazetteer Classification Scheme"


def parent_keys(blpu: DataFrame) -> DataFrame:
    """Every uprn named as a parent, with the number of blpu rows naming it."""
    return (
        blpu.where(F.col("parent_uprn").isNotNull())
        .groupBy("parent_uprn")
        .agg(F.count(F.lit(1)).alias("children"))
    )


def hierarchy_level_of(parent_uprn: str = "parent_uprn", is_parent: str = "_is_parent"):
    """'C' with a parent, else 'P' when named as a parent, else 'S'."""
    return (
        F.when(F.col(parent_uprn).isNotNull(), F.lit("C"))
        .when(F.coalesce(F.col(is_parent), F.lit(False)), F.lit("P"))
        .otherwise(F.lit("S"))
    )


def with_parent_flag(properties: DataFrame, blpu: DataFrame) -> DataFrame:
    """Add ``_is_parent``: whether any blpu row names the property as parent.

    The parent set is taken over all blpu rows, so a child that is filtered
    out later (non-postal, another chunk) still makes its parent a parent.
    """
    parents = parent_keys(blpu).select(
        F.col("parent_uprn").alias("uprn"), F.lit(True).alias("_is_parent")
    )
    return properties.join(parents, ["uprn"], "left")


def hierarchy_levels(blpu: DataFrame) -> DataFrame:
    """Each property as child (C), parent (P) or standalone (S), one hop only."""
    flagged = with_parent_flag(blpu.select("uprn", "parent_uprn"), blpu)
    return flagged.select("uprn", "parent_uprn", hierarchy_level_of().alias("hierarchy_level"))


def best_delivery_point(delivery_point: DataFrame) -> DataFrame:
    """One udprn per property: the most recent point that has one."""
    points = delivery_point.where(
        F.col("udprn").isNotNull() & F.col("uprn").isNotNull()
    ).select("uprn", "udprn", "end_date", "last_update_date")
    return first_per_key(
        points, ["uprn"], [*recency_keys(), "udprn"], payload=["udprn"]
    )


def best_classification(
    classification: DataFrame, preferred_scheme: str = PREFERRED_CLASS_SCHEME
) -> DataFrame:
    """One code per property: the preferred scheme first, even if ended, then recency."""
    rows = classification.select(
        "uprn", "classification_code", "class_scheme", "end_date", "last_update_date"
    )
    return first_per_key(
        rows,
        ["uprn"],
        [
            first_if(F.col("class_scheme") == F.lit(preferred_scheme)),
            *recency_keys(),
            *asc_nulls_last("classification_code"),
            *asc_nulls_last("class_scheme"),
        ],
        payload=["classification_code", "class_scheme"],
    )
