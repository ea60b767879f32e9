"""The date-fitting choice for ended business names, against a brute force.

Names, dates and addresses are made up for the tests, some with an end before
their start; the choice must agree with a plain Python ranking.
"""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gazette.operators import variants as V
from gazette.operators.overlaps import best_overlapping

DISTINCT = (
    "uprn BIGINT, base_address STRING, postcode STRING, logical_status INT, official_flag STRING, "
    "blpu_state STRING, postal_address_code STRING, parent_uprn BIGINT, hierarchy_level STRING, "
    "start_date DATE, end_date DATE, last_update_date DATE, status_rank INT"
)
NAMES = (
    "uprn BIGINT, org_key STRING, name_source STRING, name_value STRING, start_date DATE, "
    "end_date DATE"
)
RANK = {1: 0, 3: 1, 6: 2, 8: 3}


def _random_case(seed: int):
    rnd = random.Random(seed)
    def day():
        return date(1995, 1, 1) + timedelta(days=rnd.randrange(0, 9000))

    addresses, names = [], []
    for uprn in range(1, 7):
        for i in range(rnd.randrange(1, 25)):
            start = None if rnd.random() < 0.15 else day()
            end = None if rnd.random() < 0.4 else day()
            status = rnd.choice([1, 3, 6, 8])
            addresses.append((uprn, f"ADDR {rnd.randrange(5)} {i % 3}", "PC", status,
                              rnd.choice(["Y", "N", None]), None, "D", None, "S", start, end,
                              None if rnd.random() < 0.2 else day(), RANK[status]))
        for j in range(rnd.randrange(0, 8)):
            start = None if rnd.random() < 0.2 else day()
            names.append((uprn, f"O{uprn}-{j}", "ORGANISATION", f"SHOP {j}", start, day()))
    # a name far before every address, and one on the far edges of the calendar
    names.append((1, "early", "ORGANISATION", "EARLY", date(1900, 1, 1), date(1901, 1, 1)))
    names.append((2, "edge", "ORGANISATION", "EDGE", date(1, 1, 1), date(9999, 12, 31)))
    return addresses, names


def _brute(addresses, names):
    out = []
    for (uprn, _, _, value, n_start, n_end) in names:
        best = None
        for a in addresses:
            if a[0] != uprn:
                continue
            a_start, a_end = a[9], a[10]
            overlap = (a_start is None or n_end >= a_start) and (
                a_end is None or (n_start is not None and n_start <= a_end))
            key = (0 if overlap else 1, a[12], -(a[11].toordinal() if a[11] else -10**9),
                   a[1], a[4] is None, a[4] or "")
            if best is None or key < best[0]:
                best = (key, a)
        if best:
            out.append((uprn, f"{value} {best[1][1]}", best[1][3], best[1][4]))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_choice_matches_brute_force(spark, seed):
    addresses, names = _random_case(seed)
    distinct = spark.createDataFrame(addresses, DISTINCT).distinct()
    got = V.business_historical_variants(spark.createDataFrame(names, NAMES), distinct)
    rows = sorted(((r.uprn, r.raw_address, r.logical_status, r.official_flag)
                   for r in got.collect()), key=str)
    assert rows == _brute(list(set(addresses)), names)


def test_dates_in_reverse_cost_no_more_than_others(spark):
    start, end = date(2001, 5, 1), date(2004, 5, 1)
    rows = [(1, k, start, end) for k in range(50)] + [(1, 50 + k, end, start) for k in range(50)]
    places = spark.createDataFrame(rows, "uprn BIGINT, k INT, start_date DATE, end_date DATE")
    periods = spark.createDataFrame([(1, end, start), (1, start, end)], "uprn BIGINT, from_date DATE, to_date DATE")
    written = {}

    def keep(df, name):
        written[name] = df.count()
        return df

    got = best_overlapping(periods, places, "uprn", [-F.col("k")], ["k"], keep, few_periods=0)
    # The period in reverse lies within the first fifty rows only, the other one meets all.
    assert {tuple(r) for r in got.collect()} == {(1, end, start, start, end), (1, start, end, end, start)}
    assert written["best_by_span"] <= 2 * 24


@pytest.mark.parametrize("few_periods", [0, 3, 16])
def test_choice_does_not_depend_on_the_way_of_search(spark, few_periods):
    rnd = random.Random(5)
    days = [None, *[date(2000, 1, 1) + timedelta(days=rnd.randrange(0, 900)) for _ in range(12)]]
    places = {(u, rnd.choice(days), rnd.choice(days)): k for k, u in enumerate([1, 2, 3] * 15)}
    periods = {(u, rnd.choice(days), rnd.choice(days[1:])) for u in (1, 2, 2, 3, 3, 3, 3, 3, 4)}
    found = best_overlapping(
        spark.createDataFrame(sorted(periods, key=str), "uprn BIGINT, from_date DATE, to_date DATE"),
        spark.createDataFrame([(u, k, s, e) for (u, s, e), k in places.items()], "uprn BIGINT, k INT, start_date DATE, end_date DATE"),
        "uprn", [-F.col("k")], ["k"], few_periods=few_periods,
    )

    def apart(first, last, start, end):
        return (start is not None and start > last) or (end is not None and (first is None or end < first))

    expected = set()
    for u, first, last in periods:
        own = [(apart(first, last, s, e), -k, s, e) for (v, s, e), k in places.items() if v == u]
        expected |= {(u, first, last, *min(own, key=lambda row: row[:2])[2:])} if own else set()
    assert {tuple(r) for r in found.collect()} == expected


def test_few_names_at_a_large_site_file_no_address_by_day(spark):
    days = [date(2000, 1, 1) + timedelta(days=k) for k in range(300)]
    places = spark.createDataFrame([(1, k, d, d) for k, d in enumerate(days)], "uprn BIGINT, k INT, start_date DATE, end_date DATE")
    periods = spark.createDataFrame([(1, days[7], days[9])], "uprn BIGINT, from_date DATE, to_date DATE")
    written = {}

    def keep(df, name):
        written[name] = df.count()
        return df

    got = best_overlapping(periods, places, "uprn", ["k"], ["k"], keep)
    assert [tuple(r) for r in got.collect()] == [(1, days[7], days[9], days[7], days[7])]
    assert written["best_by_span"] == 0
