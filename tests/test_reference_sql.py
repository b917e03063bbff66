"""Every query with reference SQL matches DuckDB on the sf0.01 tables."""

import pytest

from tests.compare import compare
from tidemark.plans import jobs, reports
from tidemark.plans.oracles import reference_sql

ALIASES = {"dedup_latest": "dedup_latest_rows", "row_hash": "row_hash_rows"}


def job_for(name):
    fn = ALIASES.get(name, name)
    return getattr(reports, fn, None) or getattr(jobs, fn)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_duckdb_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    df = job_for(name)(spark, folder)
    diff = compare(df, folder, reference_sql()[name])
    assert diff is None, diff
