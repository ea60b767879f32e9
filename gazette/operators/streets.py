"""Street names: the best descriptor of each street, and each address's names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.ranks import asc_nulls_last, first_if, recency_keys
from gazette.operators.best import first_per_key

_NAME_COLUMNS = ["street_description", "locality", "town_name"]


def _name_keys():
    keys = []
    for c in _NAME_COLUMNS:
        keys.extend(asc_nulls_last(c))
    return keys


def best_street_by_language(street_descriptor: DataFrame) -> DataFrame:
    """One descriptor per (usrn, language): the most recent, ties by name."""
    return first_per_key(
        street_descriptor,
        ["usrn", "language"],
        [*recency_keys(), *_name_keys()],
        payload=[*_NAME_COLUMNS, "end_date", "last_update_date"],
    )


def best_street_any(
    street_descriptor: DataFrame, by_language: DataFrame | None = None
) -> DataFrame:
    """One descriptor per usrn in any language: the most recent, English first.

    Within one language this order is the per-language order, so the winner is
    always the best descriptor of its own language: the pick runs over the
    per-language bests (``by_language``, computed when not given) instead of
    over every descriptor again.
    """
    if by_language is None:
        by_language = best_street_by_language(street_descriptor)
    return first_per_key(
        by_language,
        ["usrn"],
        [
            *recency_keys(),
            first_if(F.col("language") == "ENG"),
            *asc_nulls_last("language"),
            *_name_keys(),
        ],
        payload=["language", *_NAME_COLUMNS, "end_date", "last_update_date"],
    )


def with_street_names(
    addresses: DataFrame,
    street_descriptor: DataFrame,
    names: tuple[str, str, str] = ("street_description", "locality", "town_name"),
) -> DataFrame:
    """Add street, locality and town names to rows carrying usrn and language.

    Each name comes from the street's best descriptor in the row's own language
    when that value is set, else from its best descriptor in any language, one
    column at a time. A NULL or unknown usrn gives NULL names.
    """
    best = best_street_by_language(street_descriptor)
    # One row per street with all its languages, so that the addresses are joined once.
    by_language = best.groupBy("usrn").agg(F.collect_list(F.struct("language", *_NAME_COLUMNS)).alias("_languages"))
    any_language = best_street_any(street_descriptor, best).select("usrn", F.struct(*_NAME_COLUMNS).alias("_any"))
    joined = addresses.join(by_language.join(any_language, ["usrn"]), ["usrn"], "left")
    own = F.get(F.filter("_languages", lambda d: d["language"] == F.col("language")), F.lit(0))
    out = joined.withColumn("_own", own)
    for c, name in zip(_NAME_COLUMNS, names):
        out = out.withColumn(name, F.coalesce(F.col("_own")[c], F.col("_any")[c]))
    return out.drop("_languages", "_own", "_any")


def street_fallback(lpi: DataFrame, street_descriptor: DataFrame) -> DataFrame:
    """The chosen street, locality and town of each distinct lpi_key."""
    keys = lpi.select("lpi_key", "usrn", "language").distinct()
    named = with_street_names(keys, street_descriptor)
    return named.select("lpi_key", "usrn", "language", *_NAME_COLUMNS)


def street_keys(lpi: DataFrame) -> DataFrame:
    """Distinct (usrn, language) pairs referenced by addresses with a usrn."""
    return lpi.where(F.col("usrn").isNotNull()).select("usrn", "language").distinct()


def referenced_streets(street_descriptor: DataFrame, lpi: DataFrame) -> DataFrame:
    """Descriptors of streets some address refers to, flagging referenced languages.

    Building a subset of the flat table only needs these rows: the best
    descriptors of every referenced street are the same as over all rows.
    """
    pairs = street_keys(lpi)
    usrns = pairs.select("usrn").distinct()
    kept = street_descriptor.join(usrns, ["usrn"], "left_semi")
    flagged = kept.join(
        pairs.withColumn("_pair", F.lit(True)), ["usrn", "language"], "left"
    )
    return flagged.select(
        *street_descriptor.columns,
        F.coalesce(F.col("_pair"), F.lit(False)).alias("pair_referenced"),
    )
