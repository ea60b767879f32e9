"""Links between record tables and newest versions, on small made-up rows."""

from builders import d, table

from gazette.operators import links as L
from gazette.plans import jobs
from gazette.schemas import RECORD_TYPES


def test_orphans_and_nulls_are_counted_per_link(spark):
    tables = {name: table(spark, name, []) for name in RECORD_TYPES.values()}
    tables["blpu"] = table(spark, "blpu", [dict(uprn=1), dict(uprn=2, parent_uprn=9), dict(uprn=2, parent_uprn=9)])
    tables["lpi"] = table(spark, "lpi", [dict(uprn=1, usrn=5), dict(uprn=3), dict(uprn=None)])
    links = spark.createDataFrame([k[:3] for k in L.LINKS], "table_name STRING, column_name STRING, target_table STRING")
    got = {tuple(r)[:2]: tuple(r)[3:] for r in L.link_audit(L.link_keys(tables), links).collect()}
    assert len(got) == 10
    assert got["blpu", "parent_uprn"] == (3, 1, 2, 1)
    assert got["lpi", "uprn"] == (3, 1, 1, 1)
    assert got["lpi", "usrn"] == (3, 2, 1, 1)
    assert got["organisation", "uprn"] == (0, 0, 0, 0)


def test_orphan_rows_are_kept_whole(spark):
    tables = {name: table(spark, name, []) for name in RECORD_TYPES.values()}
    tables["blpu"] = table(spark, "blpu", [dict(uprn=1)])
    tables["lpi"] = table(spark, "lpi", [
        dict(uprn=1, lpi_key="a"), dict(uprn=3, lpi_key="b"), dict(uprn=3, lpi_key="c"), dict(uprn=3, lpi_key="c"), dict(uprn=None, lpi_key="d"),
    ])
    rows = L.orphan_rows(tables, L.link_keys(tables), "lpi", "uprn")
    assert rows.columns == ["table_name", "column_name", *tables["lpi"].columns]
    assert sorted((r["table_name"], r["column_name"], r["uprn"], r["lpi_key"]) for r in rows.collect()) == [
        ("lpi", "uprn", 3, "b"), ("lpi", "uprn", 3, "c"), ("lpi", "uprn", 3, "c"),
    ]


def test_audit_writes_orphan_rows_to_the_shared_folder(spark, scratch, monkeypatch):
    tables = {name: table(spark, name, []) for name in RECORD_TYPES.values()}
    tables["lpi"] = table(spark, "lpi", [dict(uprn=3, usrn=5), dict(uprn=3, usrn=None)])
    monkeypatch.setattr(jobs, "_split", lambda *_: (scratch, {}))
    monkeypatch.setattr(jobs.T, "read_record_tables", lambda *_: tables)
    monkeypatch.setattr(jobs, "new_run_folder", lambda _, name: f"{scratch}/{name}")
    report = jobs.record_link_audit(spark, scratch).collect()
    for r in report:
        rows = spark.read.parquet(f"{scratch}/orphan_rows/{r['table_name']}_{r['column_name']}.parquet")
        assert rows.count() == r["orphan_rows"]
    assert sum(r["orphan_rows"] for r in report) == 3


def test_latest_version_wins_by_date_then_order(spark):
    full = table(spark, "lpi", [
        dict(lpi_key="a", pro_order=1, change_type="D"), dict(lpi_key="a", pro_order=1, change_type="D"),
        dict(lpi_key="b", pro_order=9, last_update_date=d("2020-01-01")), dict(lpi_key=None),
    ])
    changes = table(spark, "lpi", [
        dict(lpi_key="b", pro_order=1, last_update_date=d("2021-01-01"), change_type="U"),
        dict(lpi_key="b", pro_order=2, last_update_date=d("2021-01-01"), change_type="D"),
        dict(lpi_key="c", pro_order=1, change_type="I"),
    ])
    got = {r["lpi_key"]: (r["pro_order"], r["deleted"], r["full_supply_rows"]) for r in L.latest_versions(full, changes, "lpi_key").collect()}
    assert got == {"a": (1, False, 2), "b": (2, True, 1), "c": (1, False, 0)}
