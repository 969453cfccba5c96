"""Filled figures, yearly series and the fetch list against plain Python, on the table with odd rows."""

import datetime as dt
from collections import defaultdict

import pytest

from geoprofile.plans import counties, loads, newest, seeds, zips
from geoprofile.sources.tables import ARCHIVE_SCHEMA, read_table


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {t: read_table(spark, odd, t).cache() for t in ("postal_codes", "county_lines", "zip_pages", "county_pages")}


def test_figures_are_filled_from_any_page_and_the_county(tables):
    fetched = {kind: {r.page_id: (r.fetched_at, r.page_id) for r in tables[f"{kind}_pages"].collect()}
               for kind in ("zip", "county")}
    place = {r.page_id: r.zip_code for r in zips.zip_hits(tables["zip_pages"], ["header"]).collect()}
    own, shared = defaultdict(list), defaultdict(list)
    for name, rows in {"cost_of_living": zips.zip_cost_of_living, "population_density": zips.zip_density}.items():
        for r in rows(tables["zip_pages"]).collect():
            own[r.zip_code, name].append((r.page_id, r[name]))
    for r in zips.zip_households(tables["zip_pages"]).collect():
        own[place[r.page_id], r.measure].append((r.page_id, r.zip))
    for rows, columns in {counties.county_cost_of_living: {"cost_of_living": "cost_of_living"},
                          counties.county_density: {"population_density": "population_density"},
                          counties.county_median_age: {"county_median_age": "median_resident_age"},
                          counties.county_households: {
                              "median_household_income_county": "household_income", "avg_household_size_county":
                              "avg_household_size", "median_house_condo_value_county": "median_house_condo_value"}}.items():
        for r in rows(tables["county_pages"]).collect():
            for column, name in columns.items():
                shared[r.county_name.lower(), name].append((r.page_id, r[column]))

    def best(found, kind):
        given = [(fetched[kind][p], v) for p, v in found if v is not None]
        return (max(given)[1], kind, max(given)[0][1], max(given)[0][0]) if given else None

    want = {}
    for s in seeds.postal_seed_load(tables["postal_codes"]).collect():
        for name in newest.FILLED:
            county = f"{s.county}_County-{s.state}".lower() if s.county and s.state else None
            want[s.zip_code, name] = (best(own[s.zip_code, name], "zip") or best(shared[county, name], "county")
                                      or (None, "none", None, None))
    got = newest.zip_figures_filled(tables["postal_codes"], tables["zip_pages"], tables["county_pages"]).collect()
    assert len(got) == len(want) and {(r.zip_code, r.figure): tuple(r)[2:] for r in got} == want
    assert {v[1] for v in want.values()} >= {"zip", "county"}


def _pages(spark, *bodies):
    """Pages of one ZIP, fetched a day apart, with made-up population labels."""
    day = lambda i: dt.datetime(2016, 4, 1) + dt.timedelta(days=i)
    rows = [(i, "http://places.example/zips/00001-0001.html", day(i), day(i), 200, "<html><body>" + "".join(
        f"<p><b>{label}</b> {value}</p>" for label, value in body.items()) + "</body></html>")
        for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows + rows[:1], ARCHIVE_SCHEMA)


def test_yearly_series_take_the_newest_value_of_each_year(spark):
    estimate, census = "Estimated zip code population in {}:", "Zip code population in {}:"
    pages = _pages(spark, {estimate.format(2016): "1,000", census.format(2010): "500", census.format(2000): "0"},
                   {estimate.format(2017): "1,210", census.format(2016): "7"},
                   {estimate.format(2016): "n/a", census.format(2010): "800"})
    got = {r.year: (r.figure, r.value, r.page_id, r.growth) for r in newest.zip_yearly_figures(pages).collect()}
    assert got == {2000: ("population", 0.0, 0, None), 2010: ("population", 800.0, 2, None),
                   2016: ("population", 7.0, 1, pytest.approx((7 / 800) ** (1 / 6) - 1)),
                   2017: ("population", 1210.0, 1, pytest.approx(1210 / 7 - 1))}
    assert newest.zip_yearly_figures(_pages(spark, {"Other": "1"})).collect() == []
