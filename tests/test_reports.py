"""Top-N and seeded draws with a caller's filter."""

import hashlib

from pyspark.sql import functions as F

from gazette.operators import flatfile as FF
from gazette.operators import reports as R
from gazette.sources.tables import read_record_tables

CONDITION = "source = 'LPI' OR is_primary"


def _flat(spark, data_dir):
    return FF.address_flatfile(read_record_tables(spark, str(data_dir / "sf0.001")))


def test_top_uprns_count_only_rows_passing_the_filter(spark, data_dir):
    flat = _flat(spark, data_dir)
    top = R.top_uprns(flat, 5, CONDITION).collect()
    counts = {r.uprn: r.c for r in flat.where(CONDITION).groupBy("uprn")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r.uprn, r.variant_count) for r in top] == expected


def test_random_large_uprn_keeps_to_one_property_and_the_filter(spark, data_dir):
    flat = _flat(spark, data_dir)
    rows = R.random_large_uprn(flat, 5, CONDITION, seed="7").collect()
    top = [r.uprn for r in R.top_uprns(flat, 5, CONDITION).collect()]
    chosen = min(top, key=lambda u: hashlib.md5(f"7:{u}".encode()).hexdigest())
    assert rows and {r.uprn for r in rows} == {chosen}
    assert all(r.source == "LPI" or r.is_primary for r in rows)
    assert len(rows) == flat.where(CONDITION).where(F.col("uprn") == chosen).count()
    assert len({r.variant_count for r in rows}) == 1


def test_random_uprn_is_uniform_over_properties_and_reproducible(spark, data_dir):
    flat = _flat(spark, data_dir)
    uprns = {r.uprn for r in flat.select("uprn").distinct().collect()}
    chosen = min(uprns, key=lambda u: hashlib.md5(f"s:{u}".encode()).hexdigest())
    rows = R.random_uprn(flat, "s").collect()
    assert {r.uprn for r in rows} == {chosen}
    order = [(not r.is_primary, r.source, r.variant_label) for r in rows]
    assert order == sorted(order)
