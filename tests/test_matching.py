"""Address matching against a comparison of every listed address with every variant."""

import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gazette.operators import matching
from gazette.operators.matching import match_addresses
from gazette.plans import jobs
from gazette.plans.workspace import staging


def words(text):
    runs = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.replace("'", "").upper())
    return frozenset(runs.split())


def plain_matches(listed, flat):
    place = lambda p: None if p is None else re.sub(r"\s+", "", p).upper()
    number = lambda found: {w for w in found if re.search("[0-9]", w)}
    known = defaultdict(set)
    for uprn, postcode, text in flat:
        if postcode is not None and text is not None:
            known[place(postcode)].add((uprn, words(text)))
    out = set()
    for postcode, text in set(listed):
        a, best = words(text or ""), {}
        for uprn, b in known[place(postcode)]:
            if a & b and (not number(a) or not number(b) or number(a) & number(b)):
                best[uprn] = max(best.get(uprn, 0), len(a & b) / len(a | b))
        top = max(best.values(), default=None)
        owners = [u for u, s in best.items() if s == top]
        out.add((postcode, text, owners[0] if len(owners) == 1 else None, top, len(owners)))
    return out


@pytest.mark.parametrize("part", ["odd", "sf0.01"])
def test_postal_addresses_find_their_property(spark, data_dir, part):
    folder = str(data_dir / part)
    listed = [tuple(r) for r in jobs.delivery_variants(spark, folder).select("postcode", "raw_address").collect()]
    flat = jobs.address_flatfile(spark, folder).where("source <> 'DELIVERY_POINT'").select("uprn", "postcode", "address_concat")
    got = [tuple(r) for r in jobs.address_match(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_matches(listed, map(tuple, flat.collect()))


@pytest.mark.parametrize("large_place", [matching.LARGE_PLACE, 3, 0])
def test_odd_addresses(spark, monkeypatch, large_place):
    monkeypatch.setattr(matching, "LARGE_PLACE", large_place)
    flat = [
        (1, "AB1 2CD", "FLAT 1, 5 HIGH ST, ABY"), (1, "AB1 2CD", "1 KING'S HOUSE, HIGH ST"), (2, "ab12cd", "FLAT 2, 5 HIGH ST, ABY"),
        (3, "AB1 2CD", "OLD MILL, HIGH ST, ABY"), (4, "AB1 2CD", None), (5, None, "OLD MILL"), (6, "ZZ1 1ZZ", "ÉCOLE"), (7, "ZZ1 1ZZ", "École!"),
    ]
    flat += [(10 + k, "QQ1 1QQ", f"UNIT {k}, 7 LONG PARK, ESTATE ROAD, ABY") for k in range(40)]
    listed = [
        ("AB1 2CD", "high st 5, aby flat 1"), ("AB1 2CD", "HIGH ST 5, ABY FLAT 1"), (" ab1 2Cd", "kings house 1"), ("AB1 2CD", "9 HIGH ST"),
        ("AB1 2CD", "HIGH ST"), ("AB1 2CD", "MILL SOMEWHERE FAR FROM ANY OTHER PLACE"), ("AB1 2CD", "..."), ("AB1 2CD", None), (None, "OLD MILL"),
        ("ZZ1 1ZZ", "école"), ("XX1 1XX", "ÉCOLE"), ("QQ1 1QQ", "UNIT 7"), ("QQ1 1QQ", "LONG PARK"), ("QQ1 1QQ", "SHOP, UNIT 12, LONG PARK"),
    ]
    shape = "postcode STRING, {} STRING"
    known = spark.createDataFrame(flat, "uprn BIGINT, " + shape.format("address_concat"))
    addresses = spark.createDataFrame(listed + listed[:2], shape.format("raw_address"))
    got = [tuple(r) for r in match_addresses(addresses, known, staging(spark)).collect()]
    assert len(got) == len(listed) and set(got) == plain_matches(listed, flat)
    assert match_addresses(addresses.limit(0), known, staging(spark)).count() == 0
    assert {r.properties for r in match_addresses(addresses, known.limit(0), staging(spark)).collect()} == {0}


@pytest.mark.parametrize("least", matching.STEPS)
def test_units_of_a_large_site_meet_only_by_their_numbers(spark, least):
    rare = F.array(F.lit("LONG"), F.lit("PARK"), F.lit("UNIT"), F.col("id").cast("string"))
    units = spark.range(200).select("id", rare.alias("rare"))
    listed, known = (units.select("id", F.explode(matching._keys(least, side)).alias("key")) for side in (True, False))
    assert listed.join(known.withColumnRenamed("id", "other"), "key").select("id", "other").distinct().count() == 200
