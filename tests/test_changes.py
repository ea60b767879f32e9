"""Change-only supplies applied to a full supply, on records made up for the test."""

from collections import Counter

from builders import d, table

from gazette.operators.links import current_records, release_delta
from gazette.plans import jobs


def test_newest_version_counts_unless_a_change_deletes_it(spark):
    row = lambda key, order, day, kind="I", code="A": {
        "class_key": key, "pro_order": order, "last_update_date": day and d(day), "change_type": kind, "classification_code": code,
    }
    full = table(spark, "classification", [
        row("kept", 1, "2020-01-01", "D"), row("gone", 1, "2020-01-01"), row("back", 1, None), row(None, 1, None), row(None, 1, None),
    ])
    changes = table(spark, "classification", [
        row("gone", 1, "2021-01-01", "D"), row("back", 1, "2021-01-01", "D"), row("back", 2, "2021-01-01", "U", "B"),
        row("back", 2, "2021-01-01", "U", "B"), row("new", 1, "2021-01-01"),
    ])
    got = current_records(full, changes, "class_key").select("class_key", "classification_code").collect()
    assert sorted(map(tuple, got), key=str) == [("back", "B"), ("kept", "A"), ("new", "A"), (None, "A"), (None, "A")]


def test_delta_turns_the_old_release_into_the_new(spark):
    shape = "uprn BIGINT, address_concat STRING, postcode STRING"
    old = spark.createDataFrame([(1, "A", None), (1, "B", "P"), (2, "A", None), (3, "A", "P")], shape)
    new = spark.createDataFrame([(1, "A", None), (1, "B", None), (3, "A", "P"), (3, "C", "P")], shape)
    assert sorted(map(tuple, release_delta(old, new).collect())) == [
        (1, "B", None, "CHANGED"), (2, "A", None, "REMOVED"), (3, "C", "P", "ADDED"),
    ]
    assert release_delta(old, old).count() == 0


def test_updated_table_equals_a_full_build(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    flat = jobs.change_supply_to_flatfile(spark, folder)
    assert flat.count() == flat.select("uprn", "address_concat").distinct().count() > 0
    updated = jobs.flatfile_update(spark, folder)
    assert Counter(map(tuple, updated.collect())) == Counter(map(tuple, flat.collect()))
