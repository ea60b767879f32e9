"""Ranks and sort keys shared by the best-row pickers.

A best-row pick is expressed as ``min(struct(keys...))``: every key here sorts
ascending inside a struct, so descending orders and NULL placement are encoded
in the key itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address status codes that may enter the flat table, with their rank.
STATUS_RANKS: dict[int, int] = {1: 0, 3: 1, 6: 2, 8: 3}
# Rank of any other status, or of a missing one.
OTHER_STATUS_RANK = 9

# Variant labels of the local authority statuses.
STATUS_LABELS: dict[int, str] = {
    1: "APPROVED",
    3: "ALTERNATIVE",
    6: "PROVISIONAL",
    8: "HISTORICAL",
}

# Variant sources in preference order, with their rank.
SOURCE_RANKS: dict[str, int] = {
    "LPI": 0,
    "ORGANISATION": 1,
    "DELIVERY_POINT": 2,
    "CUSTOM_LEVEL": 3,
}
OTHER_SOURCE_RANK = 4

# Statuses that count as a current address of a property.
CURRENT_STATUSES: tuple[int, ...] = (1, 3, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c: Column, table: dict, default) -> Column:
    out = F.lit(default)
    for k, v in table.items():
        out = F.when(c == F.lit(k), F.lit(v)).otherwise(out)
    return out


def status_rank(c: Column | str = "logical_status") -> Column:
    """1, 3, 6, 8 give 0 to 3; any other status or NULL gives 9."""
    return _lookup(_col(c), STATUS_RANKS, OTHER_STATUS_RANK)


def source_rank(c: Column | str = "source") -> Column:
    """LPI, ORGANISATION, DELIVERY_POINT, CUSTOM_LEVEL give 0 to 3, else 4."""
    return _lookup(_col(c), SOURCE_RANKS, OTHER_SOURCE_RANK)


def status_label(c: Column | str = "logical_status") -> Column:
    return _lookup(_col(c), STATUS_LABELS, None).cast("string")


# Sort keys, each ascending inside ``min(struct(...))``.


def asc_nulls_last(c: Column | str) -> list[Column | str]:
    """Two keys: NULL after every value, then the value ascending."""
    return [_col(c).isNull(), c]


def desc_date_nulls_latest(c: Column | str) -> Column:
    """Descending date where NULL counts as later than any date."""
    return -F.unix_date(F.coalesce(_col(c), F.lit("9999-12-31").cast("date")))


def desc_date_nulls_earliest(c: Column | str) -> Column:
    """Descending date where NULL counts as earlier than any date."""
    return -F.unix_date(F.coalesce(_col(c), F.lit("0001-01-01").cast("date")))


def first_if(cond: Column) -> Column:
    """Rows meeting ``cond`` first (a NULL condition counts as not met)."""
    return ~F.coalesce(cond, F.lit(False))


def recency_keys(end: str = "end_date", updated: str = "last_update_date") -> list[Column]:
    """Open or latest-ending rows first, then the latest update."""
    return [desc_date_nulls_latest(end), desc_date_nulls_earliest(updated)]
