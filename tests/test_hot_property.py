"""A very large site: one property with most of the addresses and names.

Some of its names and addresses end before they start. All rows are made up for
the test.
"""

import os
import random
from collections import Counter
from datetime import date, timedelta

from builders import table
from plain_gazetteer import Gazetteer

from gazette.plans import jobs

HOT = 100000000042


def _write_tables(spark, folder):
    rnd = random.Random(11)

    def day():
        return date(1990, 1, 1) + timedelta(days=rnd.randrange(0, 12000))

    blpu = [dict(uprn=HOT, addressbase_postal="D", postcode_locator="QA1 1AA")]
    blpu += [dict(uprn=u, addressbase_postal="D", postcode_locator=f"QB{u % 7} 2BB",
                  parent_uprn=HOT if u % 3 == 0 else None) for u in range(1, 40)]
    lpi = []
    for i in range(1100):
        start = None if i % 17 == 0 else day()
        end = None if i % 3 == 0 else day()
        lpi.append(dict(uprn=HOT, lpi_key=f"H{i}", language="ENG",
                        logical_status=[1, 3, 6, 8][i % 4], sao_text="UNIT",
                        sao_start_number=i, pao_text="DOCKS", usrn=i % 5,
                        start_date=start, end_date=end,
                        last_update_date=None if i % 11 == 0 else day(),
                        level=str(i % 9 - 1) if i % 4 == 0 else None))
    for u in range(1, 40):
        lpi.append(dict(uprn=u, lpi_key=f"L{u}", language="ENG", logical_status=1,
                        pao_start_number=u, usrn=u % 5, start_date=day()))
    organisation = [dict(uprn=HOT, org_key=f"O{j}", organisation=f"TRADER {j}",
                         start_date=None if j % 13 == 0 else day(), end_date=day())
                    for j in range(1100)]
    organisation += [dict(uprn=u, org_key=f"P{u}", organisation=f"SHOP {u}", end_date=day())
                     for u in range(1, 40, 4)]
    street = [dict(usrn=s, language="ENG", street_description=f"ROAD {s}", town_name="TOWN")
              for s in range(5)]
    delivery = [dict(uprn=HOT, udprn=9000 + k, building_name=f"UNIT {k}", thoroughfare="DOCKS",
                     post_town="TOWN", postcode="QA1 1AA") for k in range(50)]
    classification = [dict(uprn=HOT, class_key="C1", classification_code="CT05",
                           class_scheme="National Gazetteer Classification Scheme")]
    for name, rows in dict(blpu=blpu, lpi=lpi, organisation=organisation,
                           street_descriptor=street, delivery_point=delivery,
                           classification=classification).items():
        table(spark, name, rows).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name in ("supply_files", "supply_manifest"):
        spark.createDataFrame([], "x INT").write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_large_site_gives_the_expected_rows(spark, scratch):
    _write_tables(spark, scratch)
    plain = Gazetteer(scratch)
    for name in ("business_historical_variants", "address_flatfile"):
        got = getattr(jobs, name)(spark, scratch)
        assert Counter(map(tuple, got.collect())) == plain.expected(name, got.columns), name
