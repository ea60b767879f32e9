"""Pick one row per key by a total order.

``first_per_key`` is a grouped ``min(struct(order..., payload...))``. Unlike a
``row_number()`` window it aggregates partially before the shuffle, so a key
that holds a large share of all rows (one very large site) never lands in one
task: each map task sends at most one candidate per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the smallest by ``order``, then payload.

    ``order`` holds ascending sort keys (see ``gazette.functions.ranks`` for
    descending and NULL placement); a plain column is given by its name, so that
    it travels once even if it is payload too. The payload columns follow the order keys
    in the struct, so rows tied on every order key are broken by payload and
    the result never depends on input order or partitioning. NULL keys form
    their own group.
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    payload = list(payload)
    named = {o for o in order if isinstance(o, str)}
    best = F.min(
        F.struct(
            *[F.col(o) if isinstance(o, str) else o.alias(f"_order{i}") for i, o in enumerate(order)],
            *[F.col(c) for c in payload if c not in named],
        )
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in payload]
    )
