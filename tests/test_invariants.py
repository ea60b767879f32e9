"""Laws of the flat table and the shape of its physical plan."""

import re

from pyspark.sql import functions as F

from gazette.operators import flatfile as FF
from gazette.sources.tables import read_record_tables


def test_key_is_unique_and_every_property_has_a_primary(spark, data_dir):
    flat = FF.address_flatfile(read_record_tables(spark, str(data_dir / "odd")))
    assert flat.groupBy("uprn", "address_concat").count().where("count > 1").count() == 0
    no_primary = flat.groupBy("uprn").agg(F.max("is_primary").alias("p")).where("NOT p")
    assert no_primary.count() == 0
    assert flat.where("uprn IS NULL").count() == 0


def test_result_does_not_depend_on_partitioning_or_order(spark, data_dir):
    tables = read_record_tables(spark, str(data_dir / "sf0.001"))
    first = sorted(map(tuple, FF.address_flatfile(tables).collect()), key=str)
    shuffled = {name: df.repartition(3).orderBy(F.rand(7)) for name, df in tables.items()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(tuple, FF.address_flatfile(shuffled).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_plan_has_no_python_cross_product_or_window_over_a_property(spark, data_dir, capsys):
    flat = FF.address_flatfile(read_record_tables(spark, str(data_dir / "sf0.001")))
    plan = _plan(flat, capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, bad
    # Windows run over the days of a span, never over all rows of a property.
    windows = re.findall(r"^\(\d+\) Window\n.*\nArguments: .*\], \[(.*?)\], \[.*?\]$", plan, re.M)
    assert len(windows) == len(re.findall(r"^\(\d+\) Window$", plan, re.M))
    assert all(re.fullmatch(r"uprn#\d+L?, span#\d+", w) for w in windows), windows


def test_filters_and_columns_reach_the_scan(spark, data_dir, capsys):
    tables = read_record_tables(spark, str(data_dir / "sf0.001"))
    plan = _plan(FF.address_flatfile(tables), capsys)
    scans = plan.split("Scan parquet")[1:]
    lpi = [s for s in scans if "lpi.parquet" in s.split("ReadSchema")[0]]
    assert lpi, "no lpi scan"
    for scan in lpi:
        read_schema = scan.split("ReadSchema:")[1].splitlines()[0]
        assert "pro_order" not in read_schema and "area_name" not in read_schema
        assert "PushedFilters:" in scan
