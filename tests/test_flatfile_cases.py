"""Hand-worked cases of the flat table build, on tables built here.

The property and its names below are made up for the tests.
"""

from builders import d, table, tables

from gazette.operators import addresses as A
from gazette.operators import flatfile as FF
from gazette.operators import properties as P
from gazette.operators import reports as R
from gazette.operators import streets as S
from gazette.operators import variants as V

PREFERRED = "National Gazetteer Classification Scheme"
U = 100987650011


def sample(spark):
    return tables(
        spark,
        street_descriptor=[dict(usrn=7310042, street_description="QUILL LANE",
                                locality="NETHERBY", town_name="OXWICK", language="ENG")],
        blpu=[dict(uprn=U, addressbase_postal="D", postcode_locator="ZZ4 8QT")],
        lpi=[dict(uprn=U, lpi_key="L1", language="ENG", logical_status=1,
                  pao_start_number=27, usrn=7310042)],
        delivery_point=[dict(uprn=U, udprn=9915503, building_number=27,
                             thoroughfare="QUILL LANE", post_town="OXWICK",
                             postcode="ZZ4 8QT")],
        organisation=[dict(uprn=U, org_key="O1", organisation="PAPER KITE STUDIO")],
        classification=[dict(uprn=U, class_key="C1", classification_code="R",
                             class_scheme=PREFERRED)],
    )


def test_sample_property_gives_three_rows(spark):
    flat = FF.address_flatfile(sample(spark))
    rows = sorted(
        (r.address_concat, r.source, r.variant_label, r.logical_status, r.postal_address_code,
         r.hierarchy_level, r.is_primary, r.postcode, r.classification_code, r.udprn)
        for r in flat.collect()
    )
    assert rows == sorted([
        ("27 QUILL LANE NETHERBY OXWICK", "LPI", "APPROVED", 1, "D", "S", True,
         "ZZ4 8QT", "R", 9915503),
        ("PAPER KITE STUDIO 27 QUILL LANE NETHERBY OXWICK", "ORGANISATION",
         "BUSINESS_CURRENT", 1, "D", "S", False, "ZZ4 8QT", "R", 9915503),
        ("27 QUILL LANE OXWICK", "DELIVERY_POINT", "DELIVERY", None, None, None, False,
         "ZZ4 8QT", "R", 9915503),
    ])
    stats = R.flatfile_statistics(flat).first()
    assert tuple(stats) == (1, 3, 3.0, 3.0, 3, 3)
    assert R.variant_uplift(flat).first().uplift_percent == 200.0


def test_eligibility(spark):
    blpu = table(spark, "blpu", [dict(uprn=1, addressbase_postal=None),
                                 dict(uprn=2, addressbase_postal="N"),
                                 dict(uprn=3, addressbase_postal="n")])
    lpi = table(spark, "lpi", [dict(uprn=1, lpi_key="a", logical_status=1),
                               dict(uprn=2, lpi_key="b", logical_status=1),
                               dict(uprn=3, lpi_key="c", logical_status=5),
                               dict(uprn=3, lpi_key="d", logical_status=8),
                               dict(uprn=9, lpi_key="e", logical_status=1)])
    keys = sorted(r.lpi_key for r in A.eligible_addresses(lpi, blpu).collect())
    assert keys == ["a", "d"]


def test_hierarchy_levels(spark):
    blpu = table(spark, "blpu", [dict(uprn=1), dict(uprn=2, parent_uprn=1),
                                 dict(uprn=3, parent_uprn=2), dict(uprn=4),
                                 dict(uprn=5, parent_uprn=77)])
    got = {r.uprn: r.hierarchy_level for r in P.hierarchy_levels(blpu).collect()}
    assert got == {1: "P", 2: "C", 3: "C", 4: "S", 5: "C"}
    parents = {r.parent_uprn: r.children for r in P.parent_keys(blpu).collect()}
    assert parents == {1: 1, 2: 1, 77: 1}


def test_parent_stays_parent_when_child_is_not_postal(spark):
    t = tables(
        spark,
        blpu=[dict(uprn=1, addressbase_postal="D", postcode_locator="P1"),
              dict(uprn=2, parent_uprn=1, addressbase_postal="N", postcode_locator="P1")],
        lpi=[dict(uprn=1, lpi_key="a", logical_status=1, pao_text="HOUSE")],
    )
    base = A.address_base(t["lpi"], t["blpu"], t["street_descriptor"]).collect()
    assert [r.hierarchy_level for r in base] == ["P"]


def test_welsh_street_takes_english_locality(spark):
    sd = table(spark, "street_descriptor", [
        dict(usrn=7, language="CYM", street_description="HEOL FAWR", locality=None,
             town_name="TREF", last_update_date=d("2001-01-01")),
        dict(usrn=7, language="ENG", street_description="HIGH STREET", locality="GREEN",
             town_name="TOWN", last_update_date=d("2005-01-01")),
    ])
    lpi = table(spark, "lpi", [dict(lpi_key="w", usrn=7, language="CYM"),
                               dict(lpi_key="e", usrn=7, language="ENG"),
                               dict(lpi_key="n", usrn=None, language="ENG")])
    got = {r.lpi_key: (r.street_description, r.locality, r.town_name)
           for r in S.street_fallback(lpi, sd).collect()}
    assert got == {"w": ("HEOL FAWR", "GREEN", "TREF"),
                   "e": ("HIGH STREET", "GREEN", "TOWN"),
                   "n": (None, None, None)}


def test_business_names_unpivot(spark):
    org = table(spark, "organisation", [
        dict(uprn=1, org_key="a", organisation=" ACME", legal_name="ACME"),
        dict(uprn=1, org_key="b", organisation="Acme", legal_name="ACME"),
        dict(uprn=1, org_key="c", organisation=" ", legal_name="LEGAL ONLY"),
        dict(uprn=1, org_key="d", organisation=None, legal_name=None),
    ])
    got = sorted((r.org_key, r.name_source, r.name_value) for r in V.business_names(org).collect())
    assert got == [("a", "ORGANISATION", "ACME"), ("b", "LEGAL_NAME", "ACME"),
                   ("b", "ORGANISATION", "Acme"), ("c", "LEGAL_NAME", "LEGAL ONLY")]


def _historic_case(spark, name_start, name_end):
    return tables(
        spark,
        blpu=[dict(uprn=1, addressbase_postal="D", postcode_locator="P1")],
        lpi=[dict(uprn=1, lpi_key="h", logical_status=8, pao_text="OLD MILL",
                  start_date=d("2000-01-01"), end_date=d("2004-12-31")),
             dict(uprn=1, lpi_key="n", logical_status=1, pao_text="NEW MILL",
                  start_date=d("2005-01-01"))],
        organisation=[dict(uprn=1, org_key="o", organisation="SHOP",
                           start_date=name_start, end_date=name_end)],
    )


def _historical(t):
    base = A.address_base(t["lpi"], t["blpu"], t["street_descriptor"])
    names = V.business_names(t["organisation"])
    return [r.raw_address for r in V.business_historical_variants(names, A.distinct_addresses(base)).collect()]


def test_historical_name_takes_overlapping_address(spark):
    assert _historical(_historic_case(spark, d("2001-01-01"), d("2003-01-01"))) == ["SHOP OLD MILL"]


def test_historical_name_without_overlap_takes_best_address(spark):
    assert _historical(_historic_case(spark, d("1990-01-01"), d("1991-01-01"))) == ["SHOP NEW MILL"]


def test_historical_name_with_null_start_does_not_overlap_ended_address(spark):
    assert _historical(_historic_case(spark, None, d("2003-01-01"))) == ["SHOP NEW MILL"]


def test_open_name_on_historic_only_property_gives_no_variant(spark):
    t = tables(
        spark,
        blpu=[dict(uprn=1, addressbase_postal="D", postcode_locator="P1")],
        lpi=[dict(uprn=1, lpi_key="h", logical_status=8, pao_text="OLD MILL")],
        organisation=[dict(uprn=1, org_key="o", organisation="SHOP")],
    )
    base = A.address_base(t["lpi"], t["blpu"], t["street_descriptor"])
    distinct = A.distinct_addresses(base)
    names = V.business_names(t["organisation"])
    assert V.business_current_variants(names, A.best_current_address(distinct)).count() == 0


def test_preferred_scheme_wins_even_when_ended(spark):
    cls = table(spark, "classification", [
        dict(uprn=1, class_key="a", classification_code="OLD", class_scheme=PREFERRED,
             end_date=d("2001-01-01")),
        dict(uprn=1, class_key="b", classification_code="NEW", class_scheme="Other Scheme"),
    ])
    assert [r.classification_code for r in P.best_classification(cls).collect()] == ["OLD"]


def test_lpi_beats_equal_delivery_text_and_primaries(spark):
    t = tables(
        spark,
        blpu=[dict(uprn=1, addressbase_postal="D", postcode_locator="P1"),
              dict(uprn=2, addressbase_postal="D", postcode_locator="P2"),
              dict(uprn=3, addressbase_postal="N", postcode_locator="P3")],
        lpi=[dict(uprn=1, lpi_key="a", logical_status=1, pao_text="ONE"),
             dict(uprn=1, lpi_key="b", logical_status=1, pao_text="UN", language="CYM"),
             dict(uprn=2, lpi_key="c", logical_status=6, pao_text="PROV"),
             dict(uprn=2, lpi_key="d", logical_status=8, pao_text="HIST"),
             dict(uprn=3, lpi_key="e", logical_status=1, pao_text="NON POSTAL")],
        delivery_point=[dict(uprn=1, udprn=10, building_name="ONE", postcode="DP1"),
                        dict(uprn=3, udprn=30, building_name="BOX", postcode="DP3")],
    )
    flat = FF.address_flatfile(t).collect()
    got = sorted((r.uprn, r.address_concat, r.source, r.is_primary, r.postcode) for r in flat)
    assert got == [
        (1, "ONE", "LPI", True, "P1"),
        (1, "UN", "LPI", True, "P1"),
        (2, "HIST", "LPI", True, "P2"),
        (2, "PROV", "LPI", False, "P2"),
        (3, "BOX", "DELIVERY_POINT", True, "DP3"),
    ]


def test_referenced_streets_keep_the_best_descriptors(spark, data_dir):
    from gazette.sources.tables import read_record_tables

    t = read_record_tables(spark, str(data_dir / "sf0.01"), ["street_descriptor", "lpi"])
    kept = S.referenced_streets(t["street_descriptor"], t["lpi"]).drop("pair_referenced")
    usrns = S.street_keys(t["lpi"]).select("usrn").distinct()
    for pick in (S.best_street_by_language, S.best_street_any):
        whole = pick(t["street_descriptor"]).join(usrns, ["usrn"], "left_semi")
        assert sorted(map(tuple, pick(kept).collect()), key=str) == sorted(
            map(tuple, whole.collect()), key=str)


def test_conservation_fails_when_a_property_is_lost(spark):
    import pytest

    t = sample(spark)
    base = A.address_base(t["lpi"], t["blpu"], t["street_descriptor"])
    flat = FF.address_flatfile(t)
    assert [tuple(r) for r in R.uprn_conservation(A.distinct_addresses(base), flat).collect()] == []
    with pytest.raises(Exception, match="lost from the flat table"):
        R.uprn_conservation(A.distinct_addresses(base), flat.where("uprn <> 100987650011")).count()
