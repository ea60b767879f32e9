"""Round trips and failure modes of the supply readers and the split.

Supply lines below are made up for the tests.
"""

import io
import os
from datetime import date
import zipfile

import pytest
from builders import d, table
from pyspark.sql import functions as F

from gazette.plans import jobs
from gazette.plans import split as SP
from gazette.schemas import RECORD_TYPES, record_schema
from gazette.sources import archives as AR
from gazette.sources import supply as S
from gazette.sources.tables import read_record_tables, read_table


def _files(spark, files: dict[str, bytes]):
    return spark.createDataFrame(list(files.items()), "file_path STRING, content BINARY")


def _csv_field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return str(value)


def render(rid: int, row: tuple) -> str:
    return ",".join([str(rid)] + [_csv_field(v) for v in row[1:]])


def test_lines_bom_and_final_newline(spark):
    files = _files(spark, {
        "a/x.csv": "﻿10,a\n﻿21,b\n77,c".encode(),
        "a/y.csv": b"24,d\n",
        "a/readme.txt": b"not data\n",
        "a/empty.csv": b"",
    })
    got = sorted(tuple(r) for r in S.raw_lines(files).collect())
    assert got == [("a/x.csv", 1, "10,a"), ("a/x.csv", 2, "21,b"), ("a/x.csv", 3, "77,c"),
                   ("a/y.csv", 1, "24,d")]
    routed = S.route_records(S.raw_lines(files))
    assert sorted((r.record_type, r.table_name) for r in routed.collect()) == [
        (10, "header"), (21, "blpu"), (24, "lpi")]
    assert [tuple(r) for r in S.dropped_lines(S.raw_lines(files)).collect()] == [("77", 1)]
    counts = {r.table_name: r.lines for r in S.record_counts(spark, routed).collect()}
    assert len(counts) == 12 and counts["blpu"] == 1 and counts["successor"] == 0


def test_no_csv_file_fails(spark):
    with pytest.raises(S.NoSupplyFilesError):
        S.raw_lines(_files(spark, {"a/readme.txt": b"x"}))


def test_parse_round_trip_with_quotes_commas_and_nulls(spark):
    # made-up rows with the parsing traps of the supply
    rows = [
        dict(record_identifier=31, change_type="I", pro_order=1, uprn=5, org_key="K1",
             organisation='SMITH, JONES & "CO"', legal_name=None, start_date=d("2001-02-03"),
             end_date=None, last_update_date=d("2002-01-01"), entry_date=d("2001-02-03")),
        dict(record_identifier=31, change_type="U", pro_order=2, uprn=6, org_key="K2",
             organisation="  PADDED  ", legal_name="", start_date=None, end_date=None,
             last_update_date=d("2003-01-01"), entry_date=d("2003-01-01")),
    ]
    expected = table(spark, "organisation", rows).collect()
    lines = [render(31, tuple(r)) for r in expected]
    lines[0] = lines[0].replace(',"K1"', ', "K1"')  # a space before an opening quote
    lines[1] = lines[1].replace(",6,", ',"6",')  # a quoted integer
    files = _files(spark, {"s/f.csv": ("\n".join(lines) + "\n").encode()})
    parsed = S.parse_records(S.route_records(S.raw_lines(files)), "organisation").collect()
    want = [tuple(r) for r in expected]
    want[1] = want[1][:6] + (None,) + want[1][7:]  # an empty quoted field is NULL
    assert sorted(map(tuple, parsed), key=str) == sorted(want, key=str)


@pytest.mark.parametrize(
    "line",
    [
        "31,I,1,5,K1,NAME,,2001-02-03,,2002-01-01",  # a field short
        "31,I,1,5,K1,NAME,,2001-02-03,,2002-01-01,2001-02-03,9",  # a field extra
        "31,I,X1,5,K1,NAME,,2001-02-03,,2002-01-01,2001-02-03",  # letters in a number
        "31,I,1,5,K1,NAME,,2001-02-30,,2002-01-01,2001-02-03",  # an impossible date
        "10,CUSTODIAN,9000,2026-06-30,1,2026-06-30,25:00:00,2.0,F",  # a bad time of day
    ],
)
def test_misfit_lines_are_found_and_fail_the_parse(spark, line):
    good = "31,I,1,5,K1,NAME,,2001-02-03,,2002-01-01,2001-02-03"
    files = _files(spark, {"s/f.csv": (good + "\n" + line + "\n").encode()})
    routed = S.route_records(S.raw_lines(files))
    bad = S.malformed_records(routed).collect()
    assert [(r.line_number, r.line) for r in bad] == [(2, line)]
    table_name = RECORD_TYPES[int(line[:2])]
    with pytest.raises(Exception, match="malformed"):
        S.parse_records(routed, table_name).collect()


def test_split_writes_twelve_tables_and_skips_a_finished_split(spark, scratch):
    lines = [
        '10,"CUSTODIAN",9000,2026-06-30,1,2026-06-30,00:00:30,"2.0","F"',
        '21,"I",1,100,1,,,,1.0,2.0,3.0,4.0,1,9000,"E",2001-01-01,,,2001-01-01,"D","AB1 2CD",0',
        '24,"I",2,100,"L1","ENG",1,2001-01-01,,,2001-01-01,,,,,,12,,,,,7,1,,,',
        "77,unknown",
        '99,0,4,2026-06-30,00:00:31',
    ]
    files = _files(spark, {"s/f.csv": ("﻿" + "\n".join(lines)).encode()})
    out = os.path.join(scratch, "tables")
    report = SP.split_supply(spark, files, out)
    assert report["passed"] and report["known_lines"] == 4 and report["dropped_lines"] == 1
    got = read_record_tables(spark, out, list(RECORD_TYPES.values()))
    assert {t: df.count() for t, df in got.items() if df.count()} == {
        "header": 1, "blpu": 1, "lpi": 1, "trailer": 1}
    empty = read_table(spark, out, "successor")
    assert empty.count() == 0 and empty.schema == record_schema("successor")
    assert SP.split_supply(spark, files, out) == report  # a finished split is skipped


def test_split_fails_on_a_malformed_line(spark, scratch):
    files = _files(spark, {"s/f.csv": b"30,I,1,2,K,2001-01-01,,,2001-01-01\n"})
    with pytest.raises(SP.MalformedRecordsError):
        SP.split_supply(spark, files, os.path.join(scratch, "tables"))


def test_archive_scan_round_trip(spark, scratch):
    members = {"a.csv": "﻿10,x\n21,y\n", "b.csv": "24,z", "readme.txt": "note\n"}
    os.makedirs(os.path.join(scratch, "vol"), exist_ok=True)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    with open(os.path.join(scratch, "vol", "v1.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    got = sorted(tuple(r) for r in AR.scan_archives(spark, scratch).collect())
    assert got == [("vol/v1.zip", "a.csv", 1, "﻿10,x"), ("vol/v1.zip", "a.csv", 2, "21,y"),
                   ("vol/v1.zip", "b.csv", 1, "24,z")]


def test_supply_folder_reads_csv_files_recursively(spark, scratch):
    root = os.path.join(scratch, "supply")
    os.makedirs(os.path.join(root, "vol1", "retry"))
    for path, text in {"vol1/a.csv": "10,x\n", "vol1/retry/a.csv": "21,y", "vol1/note.txt": "n"}.items():
        with open(os.path.join(root, path), "w") as fh:
            fh.write(text)
    files = S.read_supply_folder(spark, root)
    got = sorted(tuple(r) for r in S.raw_lines(files).collect())
    assert got == [("vol1/a.csv", 1, "10,x"), ("vol1/retry/a.csv", 1, "21,y")]


def test_missing_tables_are_all_named(spark, scratch):
    from gazette.sources.tables import MissingTablesError, required_inputs_check

    table(spark, "blpu", [dict(uprn=1)]).write.parquet(os.path.join(scratch, "blpu.parquet"))
    with pytest.raises(MissingTablesError) as err:
        required_inputs_check(spark, scratch)
    assert err.value.missing == ["lpi", "street_descriptor", "delivery_point", "organisation",
                                 "classification"]


def test_split_from_zip_archives_equals_split_from_files(spark, scratch):
    lines = [
        '10,"CUSTODIAN",9000,2026-06-30,1,2026-06-30,00:00:30,"2.0","F"',
        '21,"I",1,100,1,,,,1.0,2.0,3.0,4.0,1,9000,"E",2001-01-01,,,2001-01-01,"D","AB1 2CD",0',
        "77,unknown",
    ]
    text = "﻿" + "\n".join(lines) + "\n"
    os.makedirs(os.path.join(scratch, "zips"))
    with zipfile.ZipFile(os.path.join(scratch, "zips", "v.zip"), "w") as zf:
        zf.writestr("f.csv", text)
    from_zip = SP.split_archives(spark, os.path.join(scratch, "zips"), os.path.join(scratch, "a"))
    from_files = SP.split_supply(spark, _files(spark, {"v/f.csv": text.encode()}),
                                 os.path.join(scratch, "b"))
    assert from_zip["tables"] == from_files["tables"] and from_zip["passed"]
    a = read_table(spark, os.path.join(scratch, "a"), "blpu").collect()
    b = read_table(spark, os.path.join(scratch, "b"), "blpu").collect()
    assert a == b and len(a) == 1


def test_undeclared_record_types_get_inferred_columns(spark, scratch):
    # Made-up lines of record types with no declared schema: two differ only in case, one has no value.
    text = (
        '77,"I",0,"RESERVED, TYPE",2026-06-30\n77,"U", 12,  "A ""B"" C",2026-07-01\r\n77,,,,,late\n10,x\n, \n'
        'ab,5,1.5,x,,\nAB,99999999999,y\nAB,1,"half\n'
    )
    _files(spark, {"s/f.csv": text.encode()}).withColumn("landed_at", F.current_timestamp()).write.parquet(f"{scratch}/supply_files.parquet")
    got = {}
    for r in jobs.parse_inferred(spark, scratch).collect():
        values = [next((v for v in f[1:] if v is not None), None) for f in r["fields"]]
        got.setdefault(r["record_type"], []).append(([f["type"] for f in r["fields"]], values))
    types = ["int", "string", "int", "string", "date", "string"]
    assert sorted(got.pop("77"), key=str) == sorted([
        (types, [77, "I", 0, "RESERVED, TYPE", date(2026, 6, 30), None]),
        (types, [77, "U", 12, 'A "B" C', date(2026, 7, 1), None]),
        (types, [77, None, None, None, None, "late"]),
    ], key=str)
    large = ["string", "bigint", "string"]
    assert sorted(got.pop("AB"), key=str) == sorted([(large, ["AB", 99999999999, "y"]), (large, ["AB", 1, '"half'])], key=str)
    assert got == {"ab": [(["string", "int", "double", "string"], ["ab", 5, 1.5, "x"])], ", ": [([], [])]}


def test_archive_members_are_packed_by_size(spark, scratch):
    os.makedirs(os.path.join(scratch, "zips"))
    with zipfile.ZipFile(os.path.join(scratch, "zips", "v.zip"), "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("large.csv", "77,x\n" * 100_000)
        for k in range(1000):
            zf.writestr(f"d/{k}.csv", f"77,{k}\n" * 10)
        zf.writestr("note.txt", "x" * 10_000_000)
    parts = AR.archive_parts(spark, os.path.join(scratch, "zips"), part_bytes=30_000).collect()
    assert sorted(len(p["members"]) for p in parts)[0] == 1 and sum(len(p["members"]) for p in parts) == 1001
    assert len(parts) <= 5 and sorted(p["size"] for p in parts)[-2] <= 30_000
    assert AR.scan_archives(spark, os.path.join(scratch, "zips")).count() == 110_000


def test_archives_without_csv_files_are_no_supply(spark, scratch):
    os.makedirs(os.path.join(scratch, "zips"))
    with zipfile.ZipFile(os.path.join(scratch, "zips", "v.zip"), "w") as zf:
        zf.writestr("readme.txt", "note")
    with pytest.raises(S.NoSupplyFilesError):
        SP.split_archives(spark, os.path.join(scratch, "zips"), os.path.join(scratch, "tables"))


def test_folder_split_names_misfits_by_file_and_line(spark, scratch):
    root = os.path.join(scratch, "supply", "deep", "er")
    os.makedirs(root)
    good = '32,"I",1,100,"{}","CODE","scheme",1.0,2020-01-01,,2020-01-01,2020-01-01\r\n'
    with open(os.path.join(root, "a.csv"), "w", newline="") as fh:
        fh.write("".join(good.format(k) for k in range(500)))
    tables = os.path.join(scratch, "tables")
    report = SP.split_supply_folder(spark, os.path.join(scratch, "supply"), tables)
    assert report["rows_written"] == 500 and report["passed"]
    with open(os.path.join(root, "b.csv"), "w", newline="") as fh:
        fh.write("".join(good.format(k) if k != 321 else "32,broken\r\n" for k in range(500)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        with pytest.raises(SP.MalformedRecordsError, match="deep/er/b.csv:322 "):
            SP.split_supply_folder(spark, os.path.join(scratch, "supply"), tables, force=True)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_failed_split_is_not_taken_for_finished(spark, scratch):
    line = '21,"I",1,{},1,,,,1.0,2.0,3.0,4.0,1,9000,"E",2001-01-01,,,2001-01-01,"D","AB1 2CD",0\r\n'
    good, bad = (_files(spark, {"v/f.csv": t.encode()}) for t in (line.format(100) * 3, line.format("x")))
    out = os.path.join(scratch, "tables")
    assert SP.split_supply(spark, good, out)["rows_written"] == 3
    with pytest.raises(SP.MalformedRecordsError):
        SP.split_supply(spark, bad, out, force=True)
    assert SP.split_supply(spark, good, out)["rows_written"] == 3
    assert read_table(spark, out, "blpu").count() == 3


def test_splittable_folder_reader_numbers_lines_exactly(spark, scratch):
    root = os.path.join(scratch, "big")
    os.makedirs(os.path.join(root, "v"))
    # made-up lines; the file is read in many small splits below
    lines = ["﻿10,first"] + [f"24,line {i},{'x' * (i % 37)}" for i in range(2, 3000)] + ["99,last"]
    with open(os.path.join(root, "v", "a.csv"), "w") as fh:
        fh.write("\n".join(lines))
    with open(os.path.join(root, "v", "b.csv"), "w") as fh:
        fh.write("21,one\n21,two\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(tuple(r) for r in S.read_supply_lines(spark, root).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(tuple(r) for r in S.raw_lines(S.read_supply_folder(spark, root)).collect())
    assert got == want and len(got) == len(lines) + 2


def test_folder_split_fails_without_csv_files(spark, scratch):
    root = os.path.join(scratch, "empty_supply")
    os.makedirs(root)
    with open(os.path.join(root, "readme.txt"), "w") as fh:
        fh.write("not data\n")
    with pytest.raises(S.NoSupplyFilesError):
        SP.split_supply_folder(spark, root, os.path.join(scratch, "tables"))
