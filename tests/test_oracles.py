"""Jobs whose result plain SQL can state, compared with DuckDB over the same
tables, on the regular tables and on the small tables with odd rows."""

import pytest

from geoprofile import jobs
from geoprofile.plans import archive, seeds
from tests.helpers import duck, spark_rows, sql_rows

CASES = {
    "postal_seed_load": seeds.POSTAL_SEED_LOAD_SQL,
    "zip_frontier": seeds.ZIP_FRONTIER_SQL,
    "number_frontier": seeds.NUMBER_FRONTIER_SQL,
    "county_seed_load": seeds.COUNTY_SEED_LOAD_SQL,
    "county_frontier": seeds.COUNTY_FRONTIER_SQL,
    "crime_index_load": seeds.CRIME_INDEX_LOAD_SQL,
    "crime_orphans": seeds.CRIME_ORPHANS_SQL,
    "crime_by_county": seeds.CRIME_BY_COUNTY_SQL,
    "page_keys": archive.PAGE_KEYS_SQL,
    "archive_dedup": archive.ARCHIVE_DEDUP_SQL,
    "latest_zip_pages": archive.LATEST_ZIP_PAGES_SQL,
    "attach_pages": archive.ATTACH_PAGES_SQL,
    "missing_pages": archive.MISSING_PAGES_SQL,
    "archive_arrival_lag": archive.ARCHIVE_ARRIVAL_LAG_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, base)
    expected = sql_rows(duck(base), CASES[name], df.columns)
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected


def test_dedup_frontier_matches_file_order(spark, odd):
    import os

    import pandas as pd

    df = jobs.dedup_frontier(spark, odd)
    rows = pd.read_parquet(os.path.join(odd, "postal_codes.parquet"))
    urls = ["http://places.example/zips/" + str(z).strip(" \t\r\n\xa0") + ".html"
            for z in rows.zip_code]
    want = {}
    for i, u in enumerate(urls):
        first, n = want.get(u, (i, 0))
        want[u] = (first, n + 1)
    got = {r.url: (r.url_index, r.n_requests) for r in df.collect()}
    assert got == want
