"""Property tests: formatting then cleaning gives the number back, arbitrary
text never breaks the page reader, and messy web pages reject cleanly."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoprofile.functions import text as tx
from geoprofile.functions.pagetree import read_page
from geoprofile.plans import counties, zips
from geoprofile.plans.rules import county_rules, zip_rules
from geoprofile.sources.tables import ARCHIVE_SCHEMA


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=50, max_size=50),
       st.lists(st.integers(min_value=0, max_value=10**6), min_size=50, max_size=50))
def test_format_then_clean_is_identity(spark, counts, tenths):
    rows = [(c, f"{c:,}", f"${c:,}", f"{t / 10:.1f}%", f"{t / 10:.1f} sq. mi.", t / 10)
            for c, t in zip(counts, tenths)]
    df = spark.createDataFrame(rows, "n long, cnt string, money string, pct string, "
                                     "unit string, x double")
    out = df.select("n", "x", tx.parse_count(F.col("cnt")).alias("a"),
                    tx.parse_money(F.col("money")).alias("b"),
                    tx.parse_percent(F.col("pct")).alias("c"),
                    tx.parse_unit(F.col("unit")).alias("d")).collect()
    for r in out:
        assert r.a == r.n and r.b == r.n
        assert abs(r.c - r.x) < 1e-9 and abs(r.d - r.x) < 1e-9


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(list("<>/!-=\"' abp&;#divtrs\n") + [
    "<td>", "<tr>", "<table>", "<!--", "-->", "<b>", "</b>", "<script>", "&amp;", "<section id=x>",
    "Males:", "<div class=\"hgraph\">", "</li>", "<ul>"]), max_size=120).map("".join))
def test_reader_never_raises(text):
    assert isinstance(read_page(text, zip_rules()), dict)
    assert isinstance(read_page(text, county_rules()), dict)


def test_messy_web_pages_reject_without_failing(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    t = dt.datetime(2016, 4, 1)
    pages = raw.select(F.col("page_id").cast("long"), F.col("url"), F.lit(t).alias("fetched_at"),
                       F.lit(t).alias("archived_at"), F.lit(200).alias("http_status"),
                       F.col("html")).select(*[F.col(f.name).cast(f.dataType)
                                               for f in ARCHIVE_SCHEMA.fields])
    n = pages.select("page_id").distinct().count()
    good, rejected = zips.split_valid_pages(zips.profiled_pages(pages))
    assert good.count() == 0
    assert rejected.select("page_id").distinct().count() == n
    cgood, crejected = counties.split_valid_pages(counties.profiled_pages(pages))
    assert cgood.count() == 0 and crejected.select("page_id").distinct().count() == n


def test_partitioning_does_not_change_results(spark, tiny):
    from geoprofile.sources.tables import read_table
    pages = read_table(spark, tiny, "zip_pages")
    one = zips.zip_households(pages.coalesce(1))
    many = zips.zip_households(pages.repartition(7))
    key = ["page_id", "measure"]
    assert sorted(map(tuple, one.orderBy(*key).collect())) == \
        sorted(map(tuple, many.orderBy(*key).collect()))
