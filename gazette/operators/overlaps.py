"""Find the best row whose dates overlap a given period, for groups of any size.

A row overlaps a period if it starts by the period's last day and ends on or after
its first. Both are questions of order, whatever the dates mean: rows and
periods that end before they start need no rule of their own.

The first question is answered by spans. Days are numbered, and nested spans of 1,
2, 4 ... days laid over them. A row is filed under every span around its start,
and the days up to the end of a period are made up of about a dozen spans, of which
exactly one holds the start of any row that qualifies. The second is answered by
order: within a span, the best row that ends on a given day or later is a running
minimum over the days, latest first.

Each span keeps one row per day on which rows end, so its size is bounded by the
calendar and not by the size of the group, and work grows with the number of rows.

A row is filed under more than twenty spans. Where a group has fewer periods than
that, as nearly all have, comparing each row with each of them is less work and gives
the same choice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days from 0001-01-01 to 9999-12-31 are numbered from 1 and stay below 2**22.
_BITS = 22
_DAYS = 1 << _BITS
_FIRST_DAY = -719162
# Groups with up to so many periods are compared directly.
FEW_PERIODS = 16
# The span of all days. The halves of span n are the spans 2n and 2n + 1.
_ALL = 1


def _day(date: str, missing: int) -> Column:
    return F.coalesce(F.unix_date(F.col(date)) - F.lit(_FIRST_DAY - 1), F.lit(missing))


def _around(day: Column) -> Column:
    """All spans that hold a day."""
    return F.transform(F.sequence(F.lit(0), F.lit(_BITS)), lambda k: F.call_function("shiftright", day + _DAYS, k))


def _up_to(day: Column) -> Column:
    """The fewest spans that together hold all days up to this one: the left neighbours of those around the next."""
    return F.transform(F.filter(_around(day + 1), lambda span: (span > _ALL) & (span % 2 == 1)), lambda span: span - 1)


def best_overlapping(
    periods: DataFrame,
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    order_columns: Sequence[str],
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
    few_periods: int = FEW_PERIODS,
) -> DataFrame:
    """For each period the best row of its group by ``order``, overlapping ones first.

    ``periods`` has the key, ``from_date`` and ``to_date`` (never NULL);
    ``rows`` the key, ``start_date``, ``end_date`` and ``order_columns``, which
    ``order`` uses. Open dates of a row never rule it out; a period without a first
    day overlaps only rows without an end. Returns the periods with the chosen
    row's ``start_date`` and ``end_date``; periods of groups without rows are left
    out. ``keep`` may write the best row of each span and day, so that the join with
    a very large group can be split. ``few_periods`` decides only how a group is
    searched, not what is found.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*[o.alias(f"order{i}") for i, o in enumerate(order)], "start_date", "end_date").alias("row")
    sizes = periods.groupBy(key).agg(F.count(F.lit(1)).alias("periods"))
    many = keep(sizes.where(F.col("periods") > few_periods).select(key), "groups_with_many_periods")
    first = _by_comparison(periods.join(many, [key], "left_anti"), rows, key, row).unionByName(
        _by_spans(periods.join(many, [key], "left_semi"), rows.join(many, [key], "left_semi"), key, row, keep)
    )
    return first.select(key, "from_date", "to_date", "first.row.start_date", "first.row.end_date")


def _by_comparison(periods: DataFrame, rows: DataFrame, key: str, row: Column) -> DataFrame:
    pairs = rows.select(key, _day("start_date", 0).alias("start"), _day("end_date", _DAYS - 1).alias("end"), row).join(periods, [key])
    apart = (F.col("start") > _day("to_date", 0)) | (F.col("end") < _day("from_date", _DAYS - 1))
    return pairs.groupBy(key, "from_date", "to_date").agg(F.min(F.struct(apart.alias("apart"), "row")).alias("first"))


def _by_spans(
    periods: DataFrame, rows: DataFrame, key: str, row: Column, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    place = [key, "span", "day"]
    filed = rows.select(
        key, F.explode(_around(_day("start_date", 0))).alias("span"), _day("end_date", _DAYS - 1).alias("day"), row
    )
    # Any row will do where none overlaps: every row ends after day 0.
    wanted = F.transform(_up_to(_day("to_date", 0)), lambda span: F.struct(span.alias("span"), _day("from_date", _DAYS - 1).alias("day")))
    anyhow = F.array(F.struct(F.lit(_ALL).alias("span"), F.lit(0).alias("day")))
    asked = periods.select(key, "from_date", "to_date", F.inline(F.concat(wanted, anyhow)))

    both = filed.withColumn("asked", F.lit(False)).unionByName(asked.select(*place, F.lit(True).alias("asked")), allowMissingColumns=True)
    days = both.groupBy(*place).agg(F.min("row").alias("row"), F.max("asked").alias("asked"))
    latest_first = Window.partitionBy(key, "span").orderBy(F.desc("day"))
    best = days.withColumn("row", F.min("row").over(latest_first)).where("asked AND row IS NOT NULL").drop("asked")

    found = asked.join(keep(best, "best_by_span"), place)
    apart = (F.col("span") == _ALL).alias("apart")
    return found.groupBy(key, "from_date", "to_date").agg(F.min(F.struct(apart, "row")).alias("first"))
