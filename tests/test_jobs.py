"""Each job over the record tables equals what plain Python works out from them."""

from collections import Counter

import pytest
from compare import diff
from plain_gazetteer import Gazetteer

from gazette.plans import jobs
from gazette.sources import statements as SST

TABLE_JOBS = sorted(n.removeprefix("rows_of_") for n in dir(Gazetteer) if n.startswith("rows_of_"))
SUPPLY_JOBS = ["raw_lines", "route_records", "record_counts", "dropped_lines",
               "supply_checksum_audit", "supply_split", "split_reconciliation"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def gazetteer(request, data_dir):
    folder = str(data_dir / request.param)
    return folder, Gazetteer(folder)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_job_gives_the_expected_rows(spark, gazetteer, name):
    folder, plain = gazetteer
    got = getattr(jobs, name)(spark, folder)
    rows, want = Counter(map(tuple, got.collect())), plain.expected(name, got.columns)
    assert rows == want, (list((rows - want).items())[:3], list((want - rows).items())[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SUPPLY_JOBS)
def test_supply_job_matches_statement(spark, data_dir, name, folder):
    folder = str(data_dir / folder)
    problem = diff(getattr(jobs, name)(spark, folder), folder, getattr(SST, name.upper() + "_SQL"))
    assert problem is None, problem
