"""The flat table: every variant of every property, one row per (uprn, text).

Plan shape, and why:

* the four generators are stacked and keyed by ``address_concat``;
* the dedupe is a grouped best-row pick on ``(uprn, address_concat)``, which
  is well spread even when one property holds a large share of all rows;
* primary election, classification and delivery point are per-property facts.
  They are aggregated per uprn (partial aggregation first) and joined back in
  a single join, which adaptive execution can split when one uprn is hot. A
  window over ``uprn`` would put a hot property's rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.ranks import asc_nulls_last, first_if, source_rank, status_rank
from gazette.functions.text import normalize_address as normalize_text
from gazette.operators import addresses as A
from gazette.operators import properties as P
from gazette.operators import variants as V
from gazette.operators.best import first_per_key
from gazette.schemas import FLATFILE_COLUMNS

DEDUPED_COLUMNS = [
    "uprn",
    "postcode",
    "address_concat",
    "logical_status",
    "blpu_state",
    "postal_address_code",
    "parent_uprn",
    "hierarchy_level",
    "source",
    "variant_label",
    "is_primary",
]


@dataclass
class Stages:
    """The intermediate results of one build, shared by its consumers."""

    base: DataFrame
    best_current: DataFrame  # of properties with a business name
    names: DataFrame
    lpi: DataFrame
    business: DataFrame
    delivery: DataFrame
    level: DataFrame

    def all_variants(self) -> DataFrame:
        return (
            self.lpi.unionByName(self.business)
            .unionByName(self.delivery)
            .unionByName(self.level)
        )


# Turns an intermediate with several consumers into one computed once, e.g.
# ``gazette.plans.workspace.stage_table``; the default leaves it lazy.
Keep = Callable[[DataFrame, str], DataFrame]


def _lazy(df: DataFrame, name: str) -> DataFrame:
    return df


def build_stages(tables: dict[str, DataFrame], keep: Keep = _lazy, repeats: bool = False) -> Stages:
    """Run the generators over the six record tables.

    The address base feeds three consumers; ``keep`` decides whether it is
    computed once (staged) or left for each consumer to recompute. With ``repeats``
    the official variants may repeat, for a consumer that keeps one row per text anyway.
    """
    base = A.address_base(tables["lpi"], tables["blpu"], tables["street_descriptor"], keep)
    base = keep(base.select(*A.DISTINCT_ADDRESS_COLUMNS, "level"), "address_base")
    names = V.business_names(tables["organisation"])
    # Few properties have a business; only their addresses are ranked for one.
    in_use = base.join(names.select("uprn").distinct(), ["uprn"], "left_semi")
    places = keep(A.distinct_addresses(in_use), "business_addresses")
    best_current = keep(A.best_current_address(places), "best_current_addresses")
    business = V.business_variants(
        V.business_current_variants(names, best_current),
        V.business_historical_variants(names, places, keep=keep),
    )
    return Stages(
        base=base,
        best_current=best_current,
        names=names,
        lpi=V.lpi_variants(A.non_empty_addresses(base) if repeats else A.distinct_addresses(base)),
        business=business,
        delivery=V.delivery_variants(tables["delivery_point"]),
        level=V.level_variants(base),
    )


def all_variants(tables: dict[str, DataFrame], keep: Keep = _lazy) -> DataFrame:
    """The multiset union of the four generators, in the variant schema."""
    return build_stages(tables, keep).all_variants()


def normalized_variants(variants: DataFrame, whitespace: str = "first") -> DataFrame:
    """Variants with a uprn, keyed by their normalised text ``address_concat``."""
    return variants.where(F.col("uprn").isNotNull()).withColumn(
        "address_concat", normalize_text("raw_address", whitespace)
    )


def normalize_address(variants: DataFrame, whitespace: str = "first") -> DataFrame:
    """Each distinct variant text with its dedupe key."""
    return (
        variants.where(F.col("raw_address").isNotNull())
        .select("raw_address")
        .distinct()
        .withColumn("address_concat", normalize_text("raw_address", whitespace))
    )


def dedupe_variants(keyed: DataFrame) -> DataFrame:
    """One row per (uprn, address_concat): primaries, status, then source order."""
    order = [
        first_if(F.col("is_primary")),
        status_rank("logical_status"),
        source_rank("source"),
        *asc_nulls_last("variant_label"),
        *asc_nulls_last("source"),
        *asc_nulls_last("postcode"),
    ]
    payload = [c for c in DEDUPED_COLUMNS if c not in ("uprn", "address_concat")]
    picked = first_per_key(keyed, ["uprn", "address_concat"], order, payload=payload)
    return picked.select(*DEDUPED_COLUMNS)


def property_facts(deduped: DataFrame) -> DataFrame:
    """Per uprn: whether it has a primary, and the row to promote if not.

    Primaries themselves are never promoted, so their texts are left out.
    """
    return deduped.groupBy("uprn").agg(
        F.max(F.col("is_primary")).alias("_has_primary"),
        F.min(
            F.when(
                ~F.col("is_primary"),
                F.struct(
                    source_rank("source").alias("r"),
                    F.col("variant_label").isNull().alias("n"),
                    F.col("variant_label").alias("l"),
                    F.col("address_concat").alias("a"),
                ),
            )
        )["a"].alias("_promote"),
    )


def _elected(deduped: DataFrame, facts: DataFrame) -> DataFrame:
    joined = deduped.join(facts, ["uprn"])
    promoted = ~F.col("_has_primary") & (F.col("address_concat") == F.col("_promote"))
    return joined.withColumn("is_primary", F.col("is_primary") | promoted)


def elect_primary(deduped: DataFrame) -> DataFrame:
    """Keep existing primaries; promote one row of properties that have none."""
    return _elected(deduped, property_facts(deduped)).select(*DEDUPED_COLUMNS)


def flatfile_from_variants(
    variants: DataFrame,
    classification: DataFrame,
    delivery_point: DataFrame,
    preferred_scheme: str = P.PREFERRED_CLASS_SCHEME,
    whitespace: str = "first",
    keep: Keep = _lazy,
) -> DataFrame:
    """Dedupe, elect primaries and add classification and udprn per property."""
    deduped = keep(dedupe_variants(normalized_variants(variants, whitespace)), "deduped_variants")
    facts = (
        property_facts(deduped)
        .join(
            P.best_classification(classification, preferred_scheme).select(
                "uprn", "classification_code"
            ),
            ["uprn"],
            "left",
        )
        .join(P.best_delivery_point(delivery_point), ["uprn"], "left")
    )
    return _elected(deduped, keep(facts, "property_facts")).select(*FLATFILE_COLUMNS)


def address_flatfile(
    tables: dict[str, DataFrame],
    preferred_scheme: str = P.PREFERRED_CLASS_SCHEME,
    whitespace: str = "first",
    keep: Keep = _lazy,
) -> DataFrame:
    """The deduplicated flat table of every property's address variants."""
    return flatfile_from_variants(
        build_stages(tables, keep, repeats=True).all_variants(),
        tables["classification"],
        tables["delivery_point"],
        preferred_scheme,
        whitespace,
        keep,
    )


def sorted_flatfile(flat: DataFrame) -> DataFrame:
    """The flat table ordered by uprn, source and variant_label."""
    return flat.orderBy("uprn", "source", "variant_label")
