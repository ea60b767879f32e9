"""Builds of some properties alone equal the same rows of a full build."""

import os
from functools import reduce

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gazette.operators import flatfile as FF
from gazette.operators import subsets
from gazette.operators.links import RECORD_KEYS, current_records, release_delta
from gazette.plans import build as B
from gazette.plans import chunk_tables as CT
from gazette.plans import full_build as FB
from gazette.plans.workspace import stage_table, staging
from gazette.sources.tables import read_record_tables, table_path


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_record_tables(spark, str(data_dir / "sf0.001"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def some(df, key, salt, share=40):
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(share)) == 0)


def made_up_changes(tables):
    """Later versions of some records: deleted, reworded, or moved to another property, parent or street."""
    later = {"last_update_date": F.lit("2090-01-01").cast("date"), "change_type": F.lit("U")}
    other = lambda column: F.col(column) + F.lit(1).cast("int")
    edits = {
        "blpu": [{"parent_uprn": F.col("uprn") - 1}, {"parent_uprn": F.lit(None).cast("bigint")}, {"addressbase_postal": F.lit("N")}],
        "lpi": [{"uprn": other("uprn")}, {"pao_text": F.lit("NEW HOUSE")}, {"logical_status": F.lit(8)}],
        "delivery_point": [{"building_name": F.lit("NEW HOUSE")}, {"uprn": other("uprn")}],
        "organisation": [{"organisation": F.lit("NEW NAME")}, {"uprn": other("uprn")}],
        "classification": [{"classification_code": F.lit("ZZ")}],
    }
    changes = {"street_descriptor": some(tables["street_descriptor"], "usrn", "s").withColumns(later | {"street_description": F.lit("NEW STREET")})}
    for name, key in RECORD_KEYS.items():
        kinds = [{"change_type": F.lit("D")}, *edits[name]]
        parts = [some(tables[name], key, k).withColumns(later | e | {"pro_order": F.lit(10**9 + k)}) for k, e in enumerate(kinds)]
        changes[name] = reduce(lambda a, b: a.unionByName(b), parts).select(tables[name].columns)
    return changes


def test_changes_bring_a_stored_table_up_to_date(spark, tables, scratch):
    changes = {name: stage_table(spark, rows, name) for name, rows in made_up_changes(tables).items()}
    none = {name: rows.limit(0) for name, rows in tables.items()}

    def full_build(later):
        current = {n: stage_table(spark, current_records(t, later[n], RECORD_KEYS.get(n)), n) for n, t in tables.items()}
        return stage_table(spark, FF.address_flatfile(current, keep=staging(spark)), "flatfile")

    old, new = full_build(none), full_build(changes)
    delta, affected, rows = FB.changed_variants(spark, tables, changes)
    expected = rows_of(release_delta(old, new))
    assert rows_of(delta) == expected and {r[-1] for r in expected} == {"ADDED", "REMOVED", "CHANGED"}
    assert 0 < affected.count() < old.select("uprn").distinct().count()

    out = os.path.join(scratch, "flat")
    B.write_flatfile(spark, old, out, 3)
    assert rows_of(B.update_flatfile(spark, out, affected, rows)) == rows_of(new)
    assert FB.changed_variants(spark, tables, none)[0].isEmpty()


def test_subset_builds_the_same_rows(spark, tables):
    wanted = some(tables["blpu"].select("uprn").union(tables["delivery_point"].select("uprn")), "uprn", "x", 7)
    flat = FF.address_flatfile(tables)
    part = FF.address_flatfile(subsets.for_properties(tables, wanted))
    expected = rows_of(flat.join(wanted.distinct(), ["uprn"], "left_semi"))
    assert rows_of(part.join(wanted.distinct(), ["uprn"], "left_semi")) == expected and expected


def test_a_chunk_is_built_from_its_own_files(spark, tables, scratch):
    folder, out = os.path.join(scratch, "chunk_tables"), os.path.join(scratch, "flat")
    CT.write_chunk_tables(spark, tables, folder, 5)
    part = CT.read_chunk_tables(spark, folder, [3])
    assert {f.split("chunk_id=")[1][0] for n in ("lpi", "organisation") for f in part[n].inputFiles()} >= {"3"}
    plan = part["lpi"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(chunk_id" in plan
    asked = []

    def build(chunks):
        asked.append(chunks)
        return FF.address_flatfile(CT.read_chunk_tables(spark, folder, chunks))

    B.write_flatfile(spark, build, out, 5, chunks_per_job=2)
    assert asked == [[0, 1], [2, 3], [4]]
    assert rows_of(B.read_flatfile(spark, out)) == rows_of(FF.address_flatfile(tables))


def test_chunk_tables_hold_no_column_that_a_build_does_not_read(spark, tables, scratch):
    folder = os.path.join(scratch, "chunk_tables")
    CT.write_chunk_tables(spark, tables, folder, 2)
    for name in ("blpu", "organisation", "classification"):
        for column in set(spark.read.parquet(table_path(folder, name)).columns) - {"chunk_id"}:
            with pytest.raises(AnalysisException):
                FF.address_flatfile({**tables, name: tables[name].drop(column)})


def test_a_failed_rebuild_leaves_the_table_as_it_was(spark, tables, scratch):
    out = os.path.join(scratch, "flat")
    flat = stage_table(spark, FF.address_flatfile(tables), "flatfile")
    B.write_flatfile(spark, flat, out, 3)
    before = rows_of(B.read_chunks(spark, out))
    # Some rows are written before one fails.
    broken = flat.repartition(8).withColumn(
        "postcode", F.when(F.xxhash64("uprn", "address_concat") % 500 == 0, F.raise_error(F.lit("broken"))).otherwise(F.lit("X"))
    )
    for replace in (lambda: B.rebuild_chunks(spark, broken, out, 3, [0, 2]), lambda: B.write_flatfile(spark, broken, out, 4, force=True)):
        with pytest.raises(Exception, match="broken"):
            replace()
        assert rows_of(B.read_chunks(spark, out)) == before
    emptied = B.rebuild_chunks(spark, flat.limit(0), out, 3, [1])
    assert emptied.count() == 0 and rows_of(B.read_chunks(spark, out)) == [r for r in before if r[-1] != 1]


def test_written_counts_equal_a_count_of_the_table(spark, tables, scratch):
    from gazette.operators import reports as R

    out = os.path.join(scratch, "flat")
    flat = stage_table(spark, FF.address_flatfile(tables), "flatfile")
    B.write_flatfile(spark, flat, out, 4, chunks_per_job=3)
    B.rebuild_chunks(spark, flat, out, 4, [2])
    counts = B.read_variant_counts(spark, out)
    assert rows_of(R.count_statistics(counts)) == rows_of(R.flatfile_statistics(flat))
    assert rows_of(R.count_uplift(counts)) == rows_of(R.variant_uplift(flat))
    assert R.largest(counts, 9).collect() == R.top_uprns(flat, 9).collect()
    assert rows_of(R.chunk_totals(spark, counts, 4)) == rows_of(R.chunk_metrics(spark, flat, 4))
