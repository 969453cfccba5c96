"""Profile validation, loads and stores: invariants on the archive tables,
and topic values on a hand-written page (made up for the tests)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from geoprofile.plans import counties, loads, zips
from geoprofile.sources.tables import ARCHIVE_SCHEMA, read_table
from tests.helpers import spark_rows
from tests.test_pagetree import PAGE


def test_accepted_plus_rejected_is_every_page(spark, sf001):
    pages = read_table(spark, sf001, "zip_pages")
    prof = zips.profiled_pages(pages, only_usable=False).cache()
    good, rejected = zips.split_valid_pages(prof)
    n_pages = pages.select("page_id").distinct().count()
    n_rejected = rejected.select("page_id").distinct().count()
    assert good.count() + n_rejected == n_pages
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"missing", "malformed", "misaligned"}
    # raw is kept for malformed values only
    assert rejected.where((F.col("reason") != "malformed") & F.col("raw").isNotNull()).count() == 0


def test_county_accepted_plus_rejected(spark, sf001):
    pages = read_table(spark, sf001, "county_pages")
    prof = counties.profiled_pages(pages, only_usable=False).cache()
    good, rejected = counties.split_valid_pages(prof)
    n_pages = pages.select("page_id").distinct().count()
    assert good.count() + rejected.select("page_id").distinct().count() == n_pages


def test_profile_job_parses_each_page_once(spark, tiny):
    plan = zips.zip_profiles(read_table(spark, tiny, "zip_pages"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def _page_df(spark, html, page_id=1, url="http://places.example/zips/00001-0001.html"):
    t = dt.datetime(2016, 4, 1)
    return spark.createDataFrame([(page_id, url, t, t, 200, html)], ARCHIVE_SCHEMA)


def test_topics_on_a_handwritten_page(spark):
    pages = _page_df(spark, PAGE)
    tr = [tuple(r) for r in zips.zip_transportation(pages).select("means", "number", "percent")
          .collect()]
    assert tr == [("walked", 1017, 16.6)]
    travel = {r.bracket: r.commuters for r in zips.zip_travel_time(pages).collect()}
    assert travel == {"less_than_5_minutes": 144, "5_to_9_minutes": 388}
    geo = zips.zip_geography(pages).first()
    assert (geo.state, geo.county, geo.county_url) == ("QA", "Delta", "/county/Delta_County-QA.html")
    near = [(r.pos, r.name, r.proximity) for r in zips.zip_nearest_locations(pages).collect()]
    assert near == [(0, "Alpha & Co", None), (1, "Beta", 62.6), (2, None, None)]
    notable = [(r.category, r.pos, r.name) for r in zips.zip_notable_locations(pages).collect()]
    assert ("parks", 0, "Oak Park") in notable and ("locations", 0, "Liberty Hall") in notable
    prices = [(r.dwelling, r.zip, r.state) for r in zips.zip_mean_prices(pages).collect()]
    assert prices == [("detached_houses", 295000, 254000)]
    rejects = {(r.field, r.reason) for r in zips.page_rejects(pages).collect()}
    assert ("cost_of_living", "missing") in rejects
    assert ("header", "malformed") in rejects  # a header link without a comma


def test_load_is_idempotent_and_order_free(spark, tiny, tmp_path):
    postal = read_table(spark, tiny, "postal_codes")
    pages = read_table(spark, tiny, "zip_pages")
    once = loads.load_zip_profiles(postal, pages, str(tmp_path / "a"))["current"]
    expected = spark_rows(loads.zip_profile_load_columns(once))
    again = loads.load_zip_profiles(postal, pages, str(tmp_path / "a"), run_id="again")["current"]
    assert spark_rows(loads.zip_profile_load_columns(again)) == expected
    cut = pages.select(F.percentile_approx("archived_at", 0.5)).first()[0]
    loads.load_zip_profiles(postal, pages.where(F.col("archived_at") > cut), str(tmp_path / "b"))
    two = loads.load_zip_profiles(postal, pages.where(F.col("archived_at") <= cut),
                                  str(tmp_path / "b"), run_id="rest")
    assert spark_rows(loads.zip_profile_load_columns(two["current"])) == expected
    assert len(os.listdir(tmp_path / "b" / "quarantine")) == 2
    quarantine = two["quarantine"]
    assert set(quarantine.columns) >= {"page_id", "url", "field", "reason"}


def test_county_load(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "county_lines")
    pages = read_table(spark, sf001, "county_pages")
    res = loads.load_county_profiles(lines, pages, str(tmp_path))
    cur = loads.county_profile_load_columns(res["current"])
    assert cur.count() == cur.select("county_name").distinct().count() > 0
    listed = {r.stem for r in __import__("geoprofile.plans.seeds", fromlist=["x"])
              .county_seed_load(lines).collect()}
    assert {r.county_name for r in cur.collect()} <= listed
    assert res["missing"].count() + cur.count() == len(listed)


def test_write_profiles_round_trip(spark, tiny, tmp_path):
    good, _ = zips.split_valid_pages(zips.profiled_pages(read_table(spark, tiny, "zip_pages")))
    pq, js = loads.write_profiles(good.select("page_id", "zip_code", "profile"), str(tmp_path))
    from_parquet = spark.read.parquet(pq)
    from_json = loads.read_json_profiles(spark, js, from_parquet.schema)
    assert sorted(from_json.drop("null_fields").columns) == sorted(from_parquet.columns)
    cols = [c for c in from_parquet.columns if c not in ("nearest_locations",)]
    assert spark_rows(from_json.select(*cols)) == spark_rows(from_parquet.select(*cols))
    assert os.path.isdir(js)


def test_topic_job_never_shuffles_page_bodies(spark, tiny):
    """Copies of a record are dropped after the single parse; below it, pages
    are read straight from their splits."""
    df = zips.zip_population(read_table(spark, tiny, "zip_pages"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("MapInArrow")
    assert "Exchange" in after and "Exchange" not in before and "Join" not in plan

def test_profile_jobs_read_pages_from_their_splits(spark, tiny):
    for df in (zips.zip_profiles(read_table(spark, tiny, "zip_pages")),
               counties.county_profiles(read_table(spark, tiny, "county_pages"))):
        before = df._jdf.queryExecution().executedPlan().toString().split("MapInArrow")
        assert len(before) == 2 and "Exchange" not in before[1]


def test_filters_read_the_errors_of_a_page(spark):
    """Choosing valid pages must not work out every check again inside the filter."""
    pages = spark.createDataFrame([(1, "http://places.example/zips/1.html", None, None, 200, "<p>x</p>")],
                                  ARCHIVE_SCHEMA)
    good, rejected = zips.split_valid_pages(zips.profiled_pages(pages))

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    for df in (good, rejected):
        filters = [n for n in nodes(df._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Filter"]
        assert filters
        assert not [n for n in filters if "hits" in n.references().toSeq().mkString(",")]


def test_a_profile_is_built_with_the_named_parts_only(spark, tiny):
    pages = read_table(spark, tiny, "zip_pages")
    few = zips.profiled_pages(pages, distinct=False, parts=["unemployment", "state"])
    assert few.schema["profile"].dataType.names == ["state", "unemployment"]
    whole, scalars = (zips.profiled_pages(pages, distinct=False, parts=p) for p in (None, zips.PARTS_WITH_SCALARS))
    flat = [df.select(*zips.flatten_scalars(df, "profile")).columns for df in (whole, scalars)]
    assert flat[0] == flat[1]


def test_profiles_are_the_same_from_fields_and_from_stored_pages(spark, tiny, tmp_path):
    """Fresh pages give found values as fields, stored ones as a map."""
    pages = read_table(spark, tiny, "zip_pages")
    fresh = zips.parse_pages(pages, zips.zip_rules(), as_fields=True)
    assert {"notable.p", "header.small", "races.value"} <= set(fresh.schema["hits"].dataType.names)
    zips.zip_hits(pages, only_usable=False).write.parquet(str(tmp_path / "parsed"))
    stored = spark.read.parquet(str(tmp_path / "parsed"))
    from_fields, from_map = ({r.page_id: (r.errors, r.profile) for r in zips.profiled_pages(p).collect()}
                             for p in (pages, stored))
    assert from_fields == from_map
    assert any(profile.notable_locations for _, profile in from_fields.values())
