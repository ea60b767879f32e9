"""The part of the record tables that some properties' addresses need.

The flat table of a subset equals the full table's rows for its properties. So a
region, a chunk or the properties touched by a change can be built alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.links import RECORD_KEYS, current_records


def _having(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the only column of ``keys``."""
    return rows.join(keys.toDF("_key").distinct(), F.col(column) == F.col("_key"), "left_semi")


def _of_properties(rows: DataFrame, uprns: DataFrame) -> DataFrame:
    """Rows of the properties, and rows that name one of them as their parent."""
    if "parent_uprn" not in rows.columns:
        return _having(rows, "uprn", uprns)
    flags = uprns.toDF("_key").distinct().withColumn("_there", F.lit(True))
    own, child = flags.toDF("_own", "_is_own"), flags.toDF("_parent", "_is_child")
    marked = rows.join(own, F.col("uprn") == F.col("_own"), "left").join(child, F.col("parent_uprn") == F.col("_parent"), "left")
    return marked.where("_is_own OR _is_child").select(rows.columns)


def for_properties(tables: dict[str, DataFrame], uprns: DataFrame) -> dict[str, DataFrame]:
    """All rows that the addresses of the properties ``uprns`` need, repeats kept.

    Tables with a uprn keep the properties' own rows, blpu also those that name one
    of them as parent. Street tables keep the streets that a kept lpi row names.
    """
    uprns = uprns.select("uprn").where("uprn IS NOT NULL")
    kept = {n: _of_properties(t, uprns) for n, t in tables.items() if "uprn" in t.columns}
    streets = kept["lpi"].select("usrn")
    return {n: kept[n] if n in kept else _having(t, "usrn", streets) for n, t in tables.items()}


def affected_properties(full: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
    """Every property whose addresses may differ once ``changes`` are applied to ``full``.

    These are the properties of all versions of a changed record, the parents that
    those versions name, and the properties on streets whose descriptors changed.
    """
    found = []
    for name, key in RECORD_KEYS.items():
        rows = _having(full[name], key, changes[name].select(key)).unionByName(changes[name])
        found += [rows.select(F.col(c).alias("uprn")) for c in ("uprn", "parent_uprn") if c in rows.columns]
    streets = changes["street_descriptor"].select("usrn")
    found += [_having(t["lpi"], "usrn", streets).select("uprn") for t in (full, changes)]
    return reduce(DataFrame.union, found).where("uprn IS NOT NULL").distinct()


def current_for_properties(full: dict[str, DataFrame], changes: dict[str, DataFrame], uprns: DataFrame) -> dict[str, DataFrame]:
    """The current records that the properties ``uprns`` need.

    Only records with a version at one of these properties are looked at, but with
    all their versions, since the newest one may have moved to another property.
    """
    current = {"street_descriptor": current_records(full["street_descriptor"], changes["street_descriptor"], None)}
    for name, key in RECORD_KEYS.items():
        keys = reduce(DataFrame.union, [_of_properties(t[name], uprns).select(key) for t in (full, changes)])
        versions = [_having(t[name], key, keys).unionByName(t[name].where(F.col(key).isNull())) for t in (full, changes)]
        current[name] = current_records(*versions, key)
    return for_properties(current, uprns)
