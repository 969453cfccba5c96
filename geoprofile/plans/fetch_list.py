"""What the next crawl should fetch: places that still have no valid profile, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprofile.functions import text as tx
from geoprofile.operators.extract import hit
from geoprofile.plans import counties, zips
from geoprofile.plans.seeds import DEFAULT_BASE_URL, county_frontier, zip_frontier, zip_url
from geoprofile.sources.storage import cut_lineage


def _fetched(pages: DataFrame) -> DataFrame:
    """Per place, its newest fetch and whether any fetch is usable or valid."""
    return pages.groupBy("place").agg(F.max("fetched_at").alias("last_fetched_at"), F.max("usable").alias("usable"),
                                      F.max("valid").alias("valid"))


def _wanted(places: DataFrame, fetched: DataFrame) -> DataFrame:
    """Places without a valid page, with the first reason that holds."""
    reason = (F.when(F.col("last_fetched_at").isNull() & F.col("usable").isNull(), "missing")
              .when(~F.col("usable"), "unusable").otherwise("rejected"))
    return places.join(fetched, "place", "left").where(~F.coalesce("valid", F.lit(False))).withColumn("reason", reason)


def _status(has_html: Column) -> dict[str, Column]:
    usable = F.coalesce((F.col("http_status") == 200) & has_html, F.lit(False))
    return {"usable": usable, "valid": usable & (F.size("errors") == 0)}


def next_fetch_list(postal: DataFrame, county_lines: DataFrame, zip_pages: DataFrame, county_pages: DataFrame,
                    base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every seeded, listed or linked place without a page that passes validation.

    Places are the seeded ZIPs, the ZIPs that usable pages link to as nearest, and the
    listed counties.  ``reason``: missing (never fetched), unusable (no page with status
    200 and a body) or rejected.  ``n_links`` counts the other ZIPs that link to a ZIP.
    Repeated seeds, links and records change nothing.
    """
    links = F.coalesce(hit("nearest_zips.href"), F.array().cast("array<string>"))
    parsed = zips.profiled_pages(zip_pages, only_usable=False, distinct=False,
                                 extra=[F.col("has_html").alias("body"), links.alias("hrefs")])
    pages = cut_lineage(parsed.select(F.col("zip_code").alias("place"), "fetched_at", "hrefs",
                                      *[c.alias(n) for n, c in _status(F.col("body")).items()]))
    linked = (pages.where("usable").select(F.col("place").alias("source"), F.explode("hrefs").alias("href"))
              .select("source", tx.url_segment(F.col("href")).alias("place")).where("place != ''").distinct())
    seeds = zip_frontier(postal, base_url).select(F.col("zip_code").alias("place"), F.lit(True).alias("seeded"))
    other = F.when(F.col("source") != F.col("place"), 1)
    places = (seeds.unionByName(linked.select("place", other.alias("link")), allowMissingColumns=True)
              .groupBy("place").agg(F.coalesce(F.max("seeded"), F.lit(False)).alias("seeded"),
                                    F.count("link").alias("n_links")))
    columns = ["kind", "place", "url", "reason", "seeded", "n_links", "last_fetched_at"]
    wanted_zips = (_wanted(places, _fetched(pages)).withColumn("kind", F.lit("zip"))
                   .withColumn("url", zip_url(F.col("place"), base_url)).select(*columns))

    parsed = counties.profiled_pages(county_pages, only_usable=False)
    fetched = _fetched(parsed.select(F.col("county_name").alias("place"), "fetched_at",
                                     *[c.alias(n) for n, c in _status(_has_body()).items()]))
    listed = county_frontier(county_lines, base_url).select(
        F.concat("county", F.lit("_County-"), "state").alias("place"), "url", F.lit(True).alias("seeded"),
        F.lit(None).cast("long").alias("n_links"))
    return wanted_zips.unionByName(_wanted(listed, fetched).withColumn("kind", F.lit("county")).select(*columns))


def _has_body() -> Column:
    """County pages without a body have the single error that html is missing."""
    return ~F.exists("errors", lambda e: (e["field"] == "html") & (e["reason"] == "missing"))
