"""Exact values of the address text expressions, on rows built here."""

from pyspark.sql import functions as F

from gazette.functions.text import (
    DELIVERY_FIELDS,
    address_component,
    base_address,
    delivery_address,
    floor_word,
    gaz_trim,
    has_text,
    normalize_address,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


COMPONENT = "t STRING, sn INT, ss STRING, en INT, es STRING"


def test_component_text_and_number(spark):
    got = _one(
        spark,
        [("FLAT", 1, "A", None, None), (None, 12, "A", 14, "B"), (None, None, None, 14, None),
         ("", 5, None, None, None), (None, None, None, None, None), ("  UNIT  B ", 3, None, 4, None)],
        COMPONENT,
        address_component("t", "sn", "ss", "en", "es"),
    )
    # the text is not trimmed before the join, so its trailing space stays inside
    assert got == ["FLAT 1A", "12A-14B", "", "5", "", "UNIT  B  3-4"]


def test_trim_strips_unicode_spaces_but_not_tabs(spark):
    got = _one(
        spark,
        [("  ACME　",), ("\tX ",), (" Y ",), (None,)],
        "s STRING",
        gaz_trim("s"),
    )
    assert got == ["ACME", "\tX", "Y", None]


def test_has_text_tells_whether_a_delivery_address_is_empty(spark):
    # Made-up fields: spaces of several kinds alone make no address, a tab or line feed does.
    rows = [(" ", "\u3000", None), (None, "", None), (None, "\u00a0", 4), ("\t", None, None), ("", "\n", None), (" \u00c9 ", "", None)]
    schema = "building_name STRING, post_town STRING, building_number INT"
    missing = [F.lit(None).cast("string").alias(f) for f in DELIVERY_FIELDS if f not in schema]
    df = spark.createDataFrame(rows, schema).select("*", *missing)
    got = df.select(has_text(*DELIVERY_FIELDS), delivery_address() != "").collect()
    assert [tuple(r) for r in got] == [(x, x) for x in (False, False, True, True, True, True)]


def test_base_address_skips_empty_parts(spark):
    got = _one(
        spark,
        [("12 HIGH", "ROAD", None, "TOWN"), ("", "", None, ""), (None, None, None, None)],
        "p STRING, s STRING, l STRING, t STRING",
        base_address(F.col("p"), F.col("s"), F.col("l"), F.col("t")),
    )
    assert got == ["12 HIGH ROAD TOWN", "", ""]


def test_floor_words(spark):
    levels = ["-1", "0", "01", "2,3", "7", "-2", "G", "+1", " 1", "1\n", "99999999999", "6", ",1"]
    got = _one(spark, [(x,) for x in levels], "l STRING", floor_word("l"))
    assert got == ["BASEMENT", "GROUND", "FIRST", "SECOND", None, None, None, None, None,
                   None, None, "SIXTH", None]


def test_normalize_collapses_only_the_first_whitespace_run(spark):
    got = _one(
        spark,
        [("KING'S  ARMS  ROAD",), ("1 HIGH  ST",), ("A\t\nB",), ("A\u000bB",), ("  LEAD",), (None,)],
        "s STRING",
        normalize_address("s"),
    )
    assert got == ["KINGS ARMS  ROAD", "1 HIGH  ST", "A B", "A\u000bB", " LEAD", None]


def test_normalize_all_runs(spark):
    got = _one(spark, [("A  B \t C",)], "s STRING", normalize_address("s", "all"))
    assert got == ["A B C"]


def test_delivery_address_keeps_double_space_from_empty_premises(spark):
    cols = ("department_name STRING, organisation_name STRING, sub_building_name STRING, "
            "building_name STRING, building_number INT, dependent_thoroughfare STRING, "
            "thoroughfare STRING, double_dependent_locality STRING, dependent_locality STRING, "
            "post_town STRING")
    rows = [
        (None, "", "FLAT 1", "", 5, "", "HIGH ST", None, "", "TOWN"),
        (None, None, None, None, 27, None, "QUILL LANE", None, None, "OXWICK"),
        (None, None, None, None, None, None, None, None, None, None),
    ]
    got = _one(spark, rows, cols, delivery_address())
    assert got == ["FLAT 1  5 HIGH ST TOWN", "27 QUILL LANE OXWICK", ""]
