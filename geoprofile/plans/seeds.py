"""Seed lists, crawl frontiers and the crime index.

The postal-code list and the per-state county lists decide which pages a
profile table should hold; the crime files add one index per ZIP.  All jobs
here are plain DataFrame work: stripping, de-duplication by key with partial
(map-side) aggregation, and joins that the optimizer may broadcast when one
side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoprofile.functions import text as tx

DEFAULT_BASE_URL = "http://places.example"

# A crime index as written: digits with an optional decimal part.
_INDEX = r"^-?[0-9]+(\.[0-9]+)?$"


def state_from_file(file_name: Column, suffix: str) -> Column:
    """``AZ_crime.csv`` -> ``AZ`` for ``suffix='_crime.csv'``."""
    return F.regexp_extract(file_name, r"^(.*)" + suffix.replace(".", r"\.") + "$", 1)


def zip_url(zip_code: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/zips/"), zip_code, F.lit(".html"))


def county_url(county: Column, state: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/county/"), county, F.lit("_County-"), state,
                    F.lit(".html"))


# --- postal codes ------------------------------------------------------------

def postal_seed_load(postal: DataFrame) -> DataFrame:
    """One clean row per ZIP code; every input row counts.

    Rows sharing a code collapse to the one with fewest NULL columns, then
    the smaller place name, then the smaller county.  The choice is a
    ``min`` over a struct, so it aggregates map-side before the shuffle.
    """
    text_cols = ["place_name", "state", "state_name", "county"]
    clean = postal.select(tx.ustrip(F.col("zip_code")).alias("zip_code"),
                          *[tx.ustrip(F.col(c)).alias(c) for c in text_cols],
                          "latitude", "longitude")
    nulls = sum(F.col(c).isNull().cast("int") for c in text_cols + ["latitude", "longitude"])
    best = F.min(F.struct(nulls.alias("n_null"), "place_name", "county", "state", "state_name",
                          "latitude", "longitude"))
    return (clean.groupBy("zip_code").agg(best.alias("b"), F.count(F.lit(1)).alias("n_rows"))
            .select("zip_code", "b.place_name", "b.state", "b.state_name", "b.county",
                    "b.latitude", "b.longitude", "n_rows"))


def seed_zips(postal: DataFrame) -> DataFrame:
    """Distinct stripped ZIP codes of the seed list."""
    return postal.select(tx.ustrip(F.col("zip_code")).alias("zip_code")).distinct()


def zip_frontier(postal: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One page URL per distinct seed ZIP code."""
    return seed_zips(postal).select("zip_code", zip_url(F.col("zip_code"), base_url).alias("url"))


def number_within(df: DataFrame, group: str, order: list[str], bucket: Column,
                  name: str = "ordinal") -> DataFrame:
    """Add a 1-based ``name`` numbering the rows of each ``group`` by ``order``.

    A group can be very large (one state may hold a third of all rows), so
    it is never sorted in one task.  Rows are numbered inside small buckets
    (``bucket`` must rise with ``order``, e.g. a code prefix or a day), and
    each bucket is shifted by the sizes of the group's earlier buckets,
    which come from a small per-bucket count.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0))
                           .alias("_offset"))
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    b = b.withColumn("_local", local)
    on = (b[group].eqNullSafe(offsets[group])) & (b["_bucket"].eqNullSafe(offsets["_bucket"]))
    return (b.join(offsets, on).drop(offsets[group]).drop(offsets["_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def number_frontier(postal: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """0-based ordinal of each ZIP URL within its state, in code order."""
    states = (postal.select(tx.ustrip(F.col("zip_code")).alias("zip_code"),
                            tx.ustrip(F.col("state")).alias("state"))
              .groupBy("zip_code").agg(F.min("state").alias("state")))
    numbered = number_within(states, "state", ["zip_code"], F.substring("zip_code", 1, 3),
                             "url_index")
    return numbered.select("state", "zip_code", zip_url(F.col("zip_code"), base_url).alias("url"),
                           (F.col("url_index") - 1).cast("bigint").alias("url_index"))


def table_order(df: DataFrame) -> DataFrame:
    """Add ``row_pos``: the 0-based position of each row in file order.

    Positions come from the Parquet row index of each file plus the row
    counts of the files before it (a tiny per-file aggregate), so no task
    ever sees more than its own split.
    """
    b = df.select("*", F.col("_metadata.file_path").alias("_file"),
                  F.col("_metadata.row_index").alias("_row"))
    sizes = b.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (b.join(offsets, "_file")
            .withColumn("row_pos", (F.col("_offset") + F.col("_row")).cast("bigint"))
            .drop("_file", "_row", "_offset", "_n"))


def dedup_frontier(postal: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per URL: the first frontier row wins; counts the repeats."""
    rows = table_order(postal).select(
        zip_url(tx.ustrip(F.col("zip_code")), base_url).alias("url"),
        F.col("row_pos").alias("url_index"))
    return rows.groupBy("url").agg(F.min("url_index").alias("url_index"),
                                   F.count(F.lit(1)).alias("n_requests"))


# --- county lists -----------------------------------------------------------

def county_seed_load(lines: DataFrame) -> DataFrame:
    """Distinct (state, county) of the per-state county lists, with page stem."""
    clean = (lines.select(state_from_file(F.col("file_name"), "_counties.txt").alias("state"),
                          tx.ustrip(F.col("line")).alias("county"), "line_no")
             .where(F.length("county") > 0))
    return (clean.groupBy("state", "county").agg(F.min("line_no").alias("first_line"))
            .select("state", "county",
                    F.concat("county", F.lit("_County-"), "state").alias("stem"),
                    F.col("first_line").cast("int")))


def county_frontier(lines: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    seeds = county_seed_load(lines)
    return seeds.select("state", "county",
                        county_url(F.col("county"), F.col("state"), base_url).alias("url"))


# --- crime index --------------------------------------------------------------

def _crime_lines(crime: DataFrame) -> DataFrame:
    """Distinct lines with state, stripped ZIP and typed value."""
    value = tx.ustrip(F.col("crime_index"))
    return (crime.select(state_from_file(F.col("file_name"), "_crime.csv").alias("state"),
                         tx.ustrip(F.col("zip_code")).alias("zip_code"), "crime_index")
            .distinct()
            .withColumn("value", F.when(value.rlike(_INDEX), value.try_cast("double"))))


def _value_key() -> Column:
    """What makes two lines' values different: the number, or the text."""
    return F.coalesce(F.col("value").cast("string"),
                      F.concat(F.lit("text:"), F.coalesce(tx.ustrip(F.col("crime_index")),
                                                           F.lit(""))))


def crime_values(crime: DataFrame) -> DataFrame:
    """One row per (state, zip_code): the index, NULL when the lines disagree
    or do not parse, and ``conflict``."""
    lines = _crime_lines(crime).withColumn("key", _value_key())
    agg = lines.groupBy("state", "zip_code").agg(
        F.count_distinct("key").alias("n_values"), F.max("value").alias("value"))
    return agg.select("state", "zip_code",
                      F.when(F.col("n_values") == 1, F.col("value")).alias("crime_index"),
                      (F.col("n_values") > 1).alias("conflict"))


def crime_index_load(crime: DataFrame, postal: DataFrame) -> DataFrame:
    """Typed crime index by state and ZIP, flagged when the ZIP is seeded."""
    seeds = seed_zips(postal).withColumn("in_seeds", F.lit(True))
    return (crime_values(crime).join(seeds, "zip_code", "left")
            .select("state", "zip_code", "crime_index",
                    F.coalesce("in_seeds", F.lit(False)).alias("in_seeds")))


def crime_orphans(crime: DataFrame, postal: DataFrame) -> DataFrame:
    """Crime lines that match no seed, do not parse, or disagree."""
    lines = _crime_lines(crime)
    seeds = seed_zips(postal).withColumn("seeded", F.lit(True))
    conflicts = crime_values(crime).where("conflict").select("state", "zip_code",
                                                             F.lit(True).alias("conflict"))
    flagged = (lines.join(seeds, "zip_code", "left").join(conflicts, ["state", "zip_code"], "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("seeded").isNull(), F.lit("unseeded")),
        F.when(F.col("value").isNull(), F.lit("unparsable")),
        F.when(F.col("conflict").isNotNull(), F.lit("conflict"))))
    return flagged.select("state", "zip_code", "crime_index", F.explode(reasons).alias("reason"))


def crime_by_county(crime: DataFrame, postal: DataFrame) -> DataFrame:
    """Crime index summary per seed county (names compared upper-cased)."""
    seeds = postal_seed_load(postal).select("zip_code", "state",
                                            F.upper("county").alias("county"))
    joined = (crime_values(crime).where(F.col("crime_index").isNotNull())
              .join(seeds, ["zip_code", "state"]))
    return joined.groupBy("state", "county").agg(
        F.count_distinct("zip_code").alias("n_zips"), F.avg("crime_index").alias("mean_index"),
        F.min("crime_index").alias("min_index"), F.max("crime_index").alias("max_index"))


# --- expected results as SQL (DuckDB, tables as views under their names) ---------
# Plain-SQL statements of what the jobs above return, used by the tests.
# USTRIP removes Unicode white space at both ends, as the jobs do.

WS_CLASS = (r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
            r"\x{205F}\x{3000}\x{1C}-\x{1F}]")


def ustrip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


POSTAL_SEED_LOAD_SQL = f"""
WITH c AS (
  SELECT {ustrip_sql('zip_code')} AS zip_code, {ustrip_sql('place_name')} AS place_name,
         {ustrip_sql('state')} AS state, {ustrip_sql('state_name')} AS state_name,
         {ustrip_sql('county')} AS county, latitude, longitude
  FROM postal_codes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY
           (place_name IS NULL)::INT + (state IS NULL)::INT + (state_name IS NULL)::INT
           + (county IS NULL)::INT + (latitude IS NULL)::INT + (longitude IS NULL)::INT,
           place_name NULLS FIRST, county NULLS FIRST, state NULLS FIRST,
           state_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY zip_code) AS n_rows
  FROM c)
SELECT zip_code, place_name, state, state_name, county, latitude, longitude, n_rows
FROM r WHERE rn = 1
"""

ZIP_FRONTIER_SQL = f"""
SELECT DISTINCT {ustrip_sql('zip_code')} AS zip_code,
       'http://places.example/zips/' || {ustrip_sql('zip_code')} || '.html' AS url
FROM postal_codes
"""

NUMBER_FRONTIER_SQL = f"""
WITH s AS (
  SELECT {ustrip_sql('zip_code')} AS zip_code, min({ustrip_sql('state')}) AS state
  FROM postal_codes GROUP BY 1)
SELECT state, zip_code, 'http://places.example/zips/' || zip_code || '.html' AS url,
       row_number() OVER (PARTITION BY state ORDER BY zip_code) - 1 AS url_index
FROM s
"""

COUNTY_SEED_LOAD_SQL = f"""
SELECT regexp_extract(file_name, '^(.*)_counties\\.txt$', 1) AS state,
       {ustrip_sql('line')} AS county,
       {ustrip_sql('line')} || '_County-' || regexp_extract(file_name, '^(.*)_counties\\.txt$', 1)
         AS stem,
       CAST(min(line_no) AS INTEGER) AS first_line
FROM county_lines
WHERE length({ustrip_sql('line')}) > 0
GROUP BY 1, 2, 3
"""

COUNTY_FRONTIER_SQL = f"""
SELECT DISTINCT regexp_extract(file_name, '^(.*)_counties\\.txt$', 1) AS state,
       {ustrip_sql('line')} AS county,
       'http://places.example/county/' || {ustrip_sql('line')} || '_County-'
         || regexp_extract(file_name, '^(.*)_counties\\.txt$', 1) || '.html' AS url
FROM county_lines
WHERE length({ustrip_sql('line')}) > 0
"""

_CRIME_VALUES_SQL = f"""
lines AS (
  SELECT DISTINCT regexp_extract(file_name, '^(.*)_crime\\.csv$', 1) AS state,
         {ustrip_sql('zip_code')} AS zip_code, crime_index
  FROM crime_rows),
typed AS (
  SELECT *, CASE WHEN regexp_matches({ustrip_sql('crime_index')}, '^-?[0-9]+(\\.[0-9]+)?$')
                 THEN CAST({ustrip_sql('crime_index')} AS DOUBLE) END AS value
  FROM lines),
keyed AS (
  SELECT *, coalesce(CAST(value AS VARCHAR),
                     'text:' || coalesce({ustrip_sql('crime_index')}, '')) AS k
  FROM typed),
crime_values AS (
  SELECT state, zip_code, CASE WHEN count(DISTINCT k) = 1 THEN max(value) END AS crime_index,
         count(DISTINCT k) > 1 AS conflict
  FROM keyed GROUP BY 1, 2),
seeds AS (SELECT DISTINCT {ustrip_sql('zip_code')} AS zip_code FROM postal_codes)"""

CRIME_INDEX_LOAD_SQL = f"""
WITH {_CRIME_VALUES_SQL}
SELECT v.state, v.zip_code, v.crime_index, s.zip_code IS NOT NULL AS in_seeds
FROM crime_values v LEFT JOIN seeds s USING (zip_code)
"""

CRIME_ORPHANS_SQL = f"""
WITH {_CRIME_VALUES_SQL},
flagged AS (
  SELECT t.state, t.zip_code, t.crime_index, s.zip_code IS NULL AS unseeded,
         t.value IS NULL AS unparsable, coalesce(v.conflict, false) AS conflict
  FROM typed t LEFT JOIN seeds s USING (zip_code)
       LEFT JOIN crime_values v ON v.state = t.state AND v.zip_code = t.zip_code)
SELECT state, zip_code, crime_index, 'unseeded' AS reason FROM flagged WHERE unseeded
UNION ALL SELECT state, zip_code, crime_index, 'unparsable' FROM flagged WHERE unparsable
UNION ALL SELECT state, zip_code, crime_index, 'conflict' FROM flagged WHERE conflict
"""

CRIME_BY_COUNTY_SQL = f"""
WITH {_CRIME_VALUES_SQL},
postal AS ({POSTAL_SEED_LOAD_SQL})
SELECT p.state, upper(p.county) AS county, count(DISTINCT v.zip_code) AS n_zips,
       avg(v.crime_index) AS mean_index, min(v.crime_index) AS min_index,
       max(v.crime_index) AS max_index
FROM crime_values v JOIN postal p ON p.zip_code = v.zip_code AND p.state = v.state
WHERE v.crime_index IS NOT NULL
GROUP BY 1, 2
"""
