"""Archive bookkeeping: page keys, repeated records, latest fetches,
pairing seeds with pages, and arrival lag.

None of these jobs reads the HTML except for its length, so each selects
the few small columns it needs before any shuffle; the page bodies never
cross the network.  Grouping by ZIP code (where one ZIP can hold a large
share of all fetches) always uses aggregates that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprofile.functions import text as tx
from geoprofile.plans.seeds import DEFAULT_BASE_URL, ustrip_sql, zip_frontier

META_COLS = ["page_id", "url", "fetched_at", "archived_at", "http_status"]


def usable_flag() -> Column:
    return (F.col("http_status") == 200) & tx.non_empty(F.col("html"))


def page_meta(pages: DataFrame) -> DataFrame:
    """One row per distinct page_id with the small columns and ``usable``."""
    return (pages.select(*META_COLS, usable_flag().alias("usable"))
            .dropDuplicates(["page_id"]))


def page_keys(zip_pages: DataFrame, county_pages: DataFrame) -> DataFrame:
    """Key every archived page by the place code of its requested URL."""
    def keyed(df, kind):
        seg = tx.url_segment(F.col("url"))
        if kind == "county":
            seg = F.regexp_replace(seg, "%20", " ")
        return df.select(F.lit(kind).alias("kind"), "page_id", seg.alias("key"))

    both = keyed(zip_pages, "zip").unionByName(keyed(county_pages, "county"))
    both = both.dropDuplicates(["kind", "page_id"])
    is_county = F.col("kind") == "county"
    has_stem = F.col("key").contains("_County-")
    name = F.regexp_extract("key", r"^(.*)_County-", 1)
    state = F.substring_index("key", "_County-", -1)
    return both.select("kind", "page_id", "key",
                       F.when(is_county & has_stem, name).alias("name"),
                       F.when(is_county & has_stem, state).alias("state"))


def archive_dedup(pages: DataFrame) -> DataFrame:
    """One row per archived record with how many times it was stored."""
    slim = pages.select(*META_COLS, F.length("html").alias("html_chars"))
    return slim.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("url").alias("url"),
        F.any_value("fetched_at").alias("fetched_at"),
        F.any_value("archived_at").alias("archived_at"),
        F.any_value("http_status").alias("http_status"),
        F.any_value("html_chars").alias("html_chars"))


def latest_zip_pages(pages: DataFrame) -> DataFrame:
    """The newest usable fetch of every ZIP (by fetch time, then page_id)."""
    meta = page_meta(pages).where("usable").withColumn("zip_code", tx.url_segment(F.col("url")))
    newest = F.max_by("page_id", F.struct("fetched_at", "page_id"))
    return meta.groupBy("zip_code").agg(
        newest.alias("page_id"), F.count(F.lit(1)).alias("n_usable"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))


def _matched_fetches(postal: DataFrame, pages: DataFrame, base_url: str) -> DataFrame:
    frontier = zip_frontier(postal, base_url)
    meta = page_meta(pages).withColumn("url", tx.normalized_url(F.col("url")))
    return frontier.join(meta, "url")


def attach_pages(postal: DataFrame, pages: DataFrame,
                 base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each requested ZIP URL with its archived fetches (one row per page)."""
    return _matched_fetches(postal, pages, base_url).select("zip_code", "page_id", "http_status",
                                                            "fetched_at")


def missing_pages(postal: DataFrame, pages: DataFrame,
                  base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Seeds never archived (``none``) or never archived usably (``unusable``)."""
    frontier = zip_frontier(postal, base_url)
    meta = page_meta(pages).withColumn("url", tx.normalized_url(F.col("url")))
    per_url = meta.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"),
                                      F.max(F.col("usable").cast("int")).alias("any_usable"))
    joined = frontier.join(per_url, "url", "left")
    return (joined.where(F.coalesce(F.col("any_usable"), F.lit(0)) == 0)
            .select("zip_code",
                    F.when(F.col("n_fetches").isNull(), F.lit("none")).otherwise(F.lit("unusable"))
                    .alias("reason"),
                    F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches")))


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def archive_arrival_lag(zip_pages: DataFrame, county_pages: DataFrame) -> DataFrame:
    """Per kind and UTC fetch day: pages, pages late by over a day, largest lag."""
    def slim(df, kind):
        return (df.select(F.lit(kind).alias("kind"), "page_id", "fetched_at", "archived_at")
                .dropDuplicates(["page_id"]))

    both = slim(zip_pages, "zip").unionByName(slim(county_pages, "county"))
    lag = F.unix_micros("archived_at") - F.unix_micros("fetched_at")
    return (both.select("kind", _utc_day(F.col("fetched_at")).alias("fetch_day"), lag.alias("lag"))
            .groupBy("kind", "fetch_day")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum((F.col("lag") > 86_400_000_000).cast("bigint")).alias("late_pages"),
                 (F.max("lag") / F.lit(3_600_000_000.0)).alias("max_lag_hours")))


# --- expected results as SQL (DuckDB, tables as views under their names) ---------
# Plain-SQL statements of what the jobs above return, used by the tests.

def _segment_sql(url: str) -> str:
    """Last path segment without query, fragment or final .html."""
    return (f"regexp_replace(regexp_extract(regexp_replace({url}, '[?#].*$', ''), '[^/]*$'), "
            f"'\\.html$', '')")


def _normalized_sql(url: str) -> str:
    return f"regexp_replace(regexp_replace({url}, '[?#].*$', ''), '^https://', 'http://')"


_USABLE_SQL = "(http_status = 200 AND html IS NOT NULL AND length(html) > 0)"

PAGE_KEYS_SQL = f"""
WITH k AS (
  SELECT DISTINCT 'zip' AS kind, page_id, {_segment_sql('url')} AS key FROM zip_pages
  UNION ALL
  SELECT DISTINCT 'county', page_id, replace({_segment_sql('url')}, '%20', ' ') FROM county_pages)
SELECT kind, page_id, key,
       CASE WHEN kind = 'county' AND contains(key, '_County-')
            THEN regexp_extract(key, '^(.*)_County-', 1) END AS name,
       CASE WHEN kind = 'county' AND contains(key, '_County-')
            THEN regexp_extract(key, '^.*_County-(.*)$', 1) END AS state
FROM k
"""

ARCHIVE_DEDUP_SQL = """
SELECT page_id, count(*) AS copies, any_value(url) AS url, any_value(fetched_at) AS fetched_at,
       any_value(archived_at) AS archived_at, any_value(http_status) AS http_status,
       any_value(length(html))::INTEGER AS html_chars
FROM zip_pages GROUP BY page_id
"""

LATEST_ZIP_PAGES_SQL = f"""
WITH u AS (
  SELECT DISTINCT page_id, {_segment_sql('url')} AS zip_code, fetched_at
  FROM zip_pages WHERE {_USABLE_SQL})
SELECT zip_code, arg_max(page_id, (fetched_at, page_id)) AS page_id, count(*) AS n_usable,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM u GROUP BY zip_code
"""

_FRONTIER_SQL = f"""
frontier AS (
  SELECT DISTINCT zip_code, 'http://places.example/zips/' || zip_code || '.html' AS url
  FROM (SELECT {ustrip_sql('zip_code')} AS zip_code FROM postal_codes))"""

ATTACH_PAGES_SQL = f"""
WITH {_FRONTIER_SQL},
p AS (SELECT DISTINCT page_id, {_normalized_sql('url')} AS url, http_status, fetched_at
      FROM zip_pages)
SELECT f.zip_code, p.page_id, p.http_status, p.fetched_at
FROM frontier f JOIN p USING (url)
"""

MISSING_PAGES_SQL = f"""
WITH {_FRONTIER_SQL},
p AS (SELECT DISTINCT page_id, {_normalized_sql('url')} AS url, {_USABLE_SQL} AS usable
      FROM zip_pages),
m AS (SELECT f.zip_code, count(p.page_id) AS n_fetches, coalesce(bool_or(p.usable), false) AS ok
      FROM frontier f LEFT JOIN p USING (url) GROUP BY f.zip_code)
SELECT zip_code, CASE WHEN n_fetches = 0 THEN 'none' ELSE 'unusable' END AS reason, n_fetches
FROM m WHERE NOT ok
"""

ARCHIVE_ARRIVAL_LAG_SQL = """
WITH d AS (
  SELECT DISTINCT 'zip' AS kind, page_id, fetched_at, archived_at FROM zip_pages
  UNION ALL
  SELECT DISTINCT 'county', page_id, fetched_at, archived_at FROM county_pages),
l AS (
  SELECT kind, DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER)
           AS fetch_day,
         epoch_us(archived_at) - epoch_us(fetched_at) AS lag
  FROM d)
SELECT kind, fetch_day, count(*) AS pages, sum(CASE WHEN lag > 86400000000 THEN 1 ELSE 0 END)
         AS late_pages, max(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1, 2
"""
