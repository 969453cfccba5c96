"""Long-form extraction and cleaning jobs on hand-written pages and rows
(all made up for the tests)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from geoprofile.operators.extract import PARSE_PARTITIONS
from geoprofile.plans import archive, zips
from geoprofile.plans.rules import zip_rules
from geoprofile.sources.tables import ARCHIVE_SCHEMA

SHORT_LIST = """<div><ul><li><b>Travel time to work (commute) in zip code</b></li>
<li><span>144</span>Less than 5 minutes</li><li>5 to 9 minutes</li></ul></div>"""

PRICES = """<div><b>Mean price in 2016:</b><div><b>Detached houses:</b><div class="hgraph"><table>
<tr><td>Z</td><td>$295,000</td></tr><tr><td>S</td><td>$254,000</td></tr></table></div></div></div>"""

COUNTY_PAGE = """<section id="population"><b>Population in 2016:</b> 52,000 (80% urban, 20% rural); it was 41,000 in 2000</section>
<section id="housing"><b>A:</b> 9,000<br/> <b>B:</b> 8,000<br/> <b>C:</b> 1,000<br/> <b>D:</b> 9,100 (it was 7,000 in 2000)</section>
<section id="races"><div><ul><li><b>White Non-Hispanic</b> (56.0%)</li><li><b>Hispanic or Latino</b> (n/a)</li></ul></div></section>
<section id="household-prices"><b>Households:</b> 705<br/><b>Median household income:</b> ($28,154 in 1999)<br/>
<div><table><tr><td>County:</td><td>2.60</td></tr><tr><td>State:</td><td>2.50</td></tr></table></div>
<b>With:</b> $880<br/> <b>Without:</b> $1,042<br/> <b>Source:</b> census</section>"""


def pages_df(spark, rows, kind="zips"):
    t = dt.datetime(2016, 4, 1)
    data = [(i, f"http://places.example/{kind}/{name}.html", t, t, 200, html)
            for i, (name, html) in enumerate(rows)]
    return spark.createDataFrame(data, ARCHIVE_SCHEMA)


def test_pages_of_one_row_group_are_parsed_by_several_tasks(spark, tmp_path):
    made_up = [(str(i), random.Random(i).randbytes(15_000).hex()) for i in range(300)]
    pages_df(spark, made_up).coalesce(1).write.parquet(str(tmp_path / "pages"))
    pages = spark.read.schema(ARCHIVE_SCHEMA).parquet(str(tmp_path / "pages"))
    spark.conf.set(PARSE_PARTITIONS, "4")
    try:
        parsed = zips.parse_pages(pages, zip_rules(["cost_of_living"])).select(F.spark_partition_id().alias("task"))
        assert len({r.task for r in parsed.collect()}) == 4
    finally:
        spark.conf.unset(PARSE_PARTITIONS)


def test_page_keys_of_odd_urls(spark):
    urls = {"http://places.example": "", "https://places.example/": "", "http://places.example?src=/a": "",
            "http://places.example/zips/00001-0001.html?src=nav#top": "00001-0001"}
    t = dt.datetime(2016, 4, 1)
    pages = spark.createDataFrame([(i, u, t, t, 200, "x") for i, u in enumerate(urls)], ARCHIVE_SCHEMA)
    got = archive.page_keys(pages, pages.limit(0)).orderBy("page_id").collect()
    assert [r.key for r in got] == [*urls.values()]
