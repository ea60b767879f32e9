"""Jobs on top of a build, on rows made up for the test, against plain Python where it helps."""

import random

from builders import d, table

from gazette.operators import reports as R
from gazette.operators.successors import current_successors
from gazette.plans import jobs
from gazette.plans.workspace import staging
from gazette.sources import supply as S


def plain_successors(links):
    after = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            after.setdefault(a, set()).add(b)
    out = set()
    for start in after:
        seen, edge, steps, found = {start}, {start}, 0, False
        while edge:
            steps += 1
            edge = {n for e in edge for n in after.get(e, ())} - seen
            seen |= edge
            for n in edge - after.keys():
                found = True
                out.add((start, n, steps, n % 2 == 0))
        if not found:
            out.add((start, None, None, None))
    return out


def test_successors_are_followed_to_their_end(spark):
    rng = random.Random(5)
    links = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 6), (5, 7), (7, 6), (8, 6), (9, 9), (10, None), (None, 11), (12, 5), (20, 21), (21, 20), (21, 22)]
    links += [(k, k + 1) for k in range(100, 112)] + [(rng.randrange(200, 260), rng.randrange(200, 300)) for _ in range(90)] + [(5, 6)]
    rows = table(spark, "successor", [{"uprn": a, "successor": b} for a, b in links])
    blpu = table(spark, "blpu", [{"uprn": k} for k in range(0, 400, 2)] + [{"uprn": 6}])
    got = [tuple(r) for r in current_successors(rows, blpu, staging(spark)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_successors(links)
    assert current_successors(rows.limit(0), blpu, staging(spark)).count() == 0


def test_ambiguous_addresses_ignore_case_and_spacing(spark):
    rows = [
        (1, "AB1 2CD", "1 HIGH  ST", True), (1, "AB1 2CD", "1 high st", False), (2, "ab12cd ", "1 High St ", True),
        (3, "AB1 2CE", "1 HIGH ST", True), (4, None, "2 LOW ST", True), (5, None, "2 LOW ST", True),
        (6, "AB1 2CD", "ÉCOLE", True), (7, "AB1 2CD", "ecole", True), (8, "AB1 2CD", "3 HIGH ST", True), (8, "AB1 2CD", "3  HIGH ST", True),
    ]
    flat = spark.createDataFrame([(*r[:3], "LPI", "APPROVED", r[3]) for r in rows],
                                 "uprn BIGINT, postcode STRING, address_concat STRING, source STRING, variant_label STRING, is_primary BOOLEAN")
    got = sorted((r.uprn, r.address_concat, r.properties) for r in R.ambiguous_addresses(flat).collect())
    assert got == [(1, "1 HIGH  ST", 2), (1, "1 high st", 2), (2, "1 High St ", 2)]


def test_outside_references_find_their_official_addresses(spark):
    refs = [("A", "x", 1, None), ("A", "x", 1, None), ("A", "y", 1, d("2020-01-01")), (None, "z", 1, None), ("B", "x", 2, None), ("B", "x", 3, None)]
    references = table(spark, "application_cross_reference",
                       [dict(zip(("source", "cross_reference", "uprn", "end_date"), r, strict=True)) for r in refs])
    flat = spark.createDataFrame([(1, "P", "ONE", True), (1, "P", "UN", True), (1, "P", "SHOP ONE", False), (3, "Q", "THREE", True)],
                                 "uprn BIGINT, postcode STRING, address_concat STRING, is_primary BOOLEAN")
    got = sorted(map(tuple, R.external_references(references, flat).collect()), key=str)
    assert got == [("A", "x", 1, "P", "ONE"), ("A", "x", 1, "P", "UN"), ("B", "x", 2, None, None), ("B", "x", 3, "Q", "THREE")]


def test_files_are_held_against_their_trailers(spark):
    texts = {
        "whole.csv": "10,x\r\n77,y\r\n99,0,3,z\r\n", "quoted.csv": '10,x\n99,0, "2",z', "cut.csv": "10,x\n77,y\n", "short.csv": "10,x\n99,0,3\n",
        "odd.csv": "10,x\n99,0,two\n", "empty.csv": "", "note.txt": "99,0,1", "mark.csv": "﻿99,0,1\n",
    }
    files = spark.createDataFrame([(k, v.encode()) for k, v in texts.items()], "file_path STRING, content BINARY")
    assert {tuple(r) for r in S.completeness_audit(files).collect()} == {
        ("whole.csv", 3, 3, "COMPLETE"), ("quoted.csv", 2, 2, "COMPLETE"), ("cut.csv", None, 2, "NO_TRAILER"), ("short.csv", 3, 2, "MISMATCH"),
        ("odd.csv", None, 2, "NO_TRAILER"), ("empty.csv", None, 0, "NO_TRAILER"), ("mark.csv", 1, 1, "COMPLETE"),
    }


def test_regional_extract_keeps_what_the_region_needs(spark, data_dir):
    counts = {r.table_name: (r.total_rows, r.kept_rows) for r in jobs.regional_supply_extract(spark, str(data_dir / "sf0.001")).collect()}
    assert len(counts) == 9 and all(0 <= kept <= total for total, kept in counts.values())
    assert 0 < counts["blpu"][1] < counts["blpu"][0] and 0 < counts["lpi"][1]


def test_versions_without_changes_are_those_of_the_full_supply(spark, scratch):
    line = '24,"I",{},1,"{}","ENG",1,2020-01-01,,{},2020-01-01,' + ',,,,,1,,,,"A",5,"1",,,"Y"\n'
    text = line.format(1, "k", "2020-01-01") + line.format(2, "k", "2021-01-01") + line.format(3, "m", "2020-01-01")
    shape = "file_path STRING, content BINARY"
    spark.createDataFrame([("a.csv", text.encode())], shape).write.parquet(f"{scratch}/supply_files.parquet")
    spark.createDataFrame([("note.txt", b"")], shape).write.parquet(f"{scratch}/change_files.parquet")
    got = jobs.lpi_latest_version(spark, scratch).collect()
    assert sorted((r.lpi_key, r.pro_order, r.full_supply_rows) for r in got) == [("k", 2, 2), ("m", 3, 1)]


def test_only_shared_addresses_are_compared_by_their_text(spark):
    rows = [(n, "AB1 2CD", f"{n // 2 if n < 4 else n} HIGH ST", "LPI", "APPROVED", True) for n in range(50)]
    flat = spark.createDataFrame(
        rows, "uprn BIGINT, postcode STRING, address_concat STRING, source STRING, variant_label STRING, is_primary BOOLEAN"
    )
    kept = {}
    got = R.ambiguous_addresses(flat, lambda df, name: kept.setdefault(name, df))
    assert sorted((r.uprn, r.properties) for r in got.collect()) == [(n, 2) for n in range(4)]
    assert kept["shared_addresses"].count() == 2
