"""Load jobs: seed lists plus page archive into current-profile tables.

A load validates every usable page, writes the rejects to a quarantine
table, writes the full nested profiles, and merges the passing pages into a
*current* table holding one profile per place: the page with the latest
fetch time (ties: larger page_id) wins, whatever order the pages arrive in.
Running a load again over the same or an overlapping archive therefore
yields the same table.

The current table is split into buckets by a hash of the place, and a merge
rewrites only those that new pages fall into (see
:mod:`geoprofile.sources.buckets`).  A failed or interrupted load leaves the
table as it was.
Parsed pages are written once, split into accepted and rejected partitions;
the profile store, the quarantine and the merge all read that table, which
cuts the lineage (an executor lost later does not force a re-parse) and
writes the parsed archive a single time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.plans import counties, zips
from geoprofile.plans.seeds import county_seed_load, seed_zips
from geoprofile.sources.buckets import BucketedTable

def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the latest ``fetched_at`` (then larger ``page_id``)
    per key.  ``max_by`` combines map-side, so a key holding a large share
    of all rows is reduced before the shuffle."""
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id"))
    return df.groupBy(key).agg(best.alias("_b")).select(key, "_b.*")


def latest_profiles(spark: SparkSession, out_dir: str, key: str) -> BucketedTable:
    """The current table of a load or stream folder, one row per ``key``."""
    return BucketedTable(spark, os.path.join(out_dir, "current"), key)


def store_profiled(profiled: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed and validated pages once, split into partitions
    ``status=accepted`` and ``status=rejected``, and return (accepted
    pages, one row per rejected page, field and reason).

    The accepted partition is the store of full nested profiles; the rejects
    are read back from the other partition, so the parsed archive is written
    a single time and later steps read the written table, not the pages.
    """
    accepted = (F.size("errors") == 0) & (F.col("http_status") == 200)
    status = F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected"))
    profiled.withColumn("status", status).write.mode("overwrite") \
        .partitionBy("status").parquet(path)
    stored = profiled.sparkSession.read.parquet(path)
    good = stored.where(F.col("status") == "accepted").drop("status")
    rejected = (stored.where((F.col("status") == "rejected") & (F.size("errors") > 0))
                .select("page_id", "url", F.inline("errors")))
    return good, rejected


# --- ZIP profiles -----------------------------------------------------------------

ZIP_CURRENT_COLS = {
    "state": "profile.state",
    "county": "profile.county.name",
    "cost_of_living": "profile.cost_of_living",
    "population_2016": "profile.population_info.total.y2016",
    "household_income": "profile.household_info.detail.household_income.zip",
}


def zip_profile_rows(good: DataFrame) -> DataFrame:
    """Rows of the current ZIP table: keys, summary columns, full profile."""
    return good.select("zip_code", "page_id", "fetched_at",
                       *[F.col(c).alias(n) for n, c in ZIP_CURRENT_COLS.items()], "profile")


def current_zip_profiles(pages: DataFrame, parts: Sequence[str] | None = None) -> DataFrame:
    """Current profile of every ZIP with a validating page (no seed filter).

    ``parts`` names the top-level fields of the profile to keep (default: all),
    so that a job that needs a few values does not shuffle whole profiles."""
    values = [F.col(c).alias(n) for n, c in ZIP_CURRENT_COLS.items()]
    if parts is None:
        values.append(F.col("profile"))
    elif parts:
        values.append(F.struct(*[F.col(f"profile.{p}") for p in parts]).alias("profile"))
    built = None if parts is None else {path.split(".")[1] for path in ZIP_CURRENT_COLS.values()} | set(parts)
    good, _ = zips.split_valid_pages(zips.profiled_pages(pages, distinct=False, values=values, parts=built))
    return latest_per_key(good.drop("url", "archived_at", "http_status", "errors"), "zip_code")


def load_zip_profiles(postal: DataFrame, pages: DataFrame, out_dir: str,
                      run_id: str | None = None) -> dict[str, DataFrame]:
    """Validate, quarantine, store and merge one batch of ZIP pages.

    Each load keeps its profiles and reports under its own ``run_id`` (default:
    a new one), so those of earlier loads stay; repeating an id replaces them.

    ``out_dir`` holds ``profiles/`` (every parsed page with its errors and
    nested profile, in partitions ``status=accepted`` and ``status=rejected``),
    ``quarantine/`` (url, field, reason, raw of every rejected page),
    ``current/`` (one row per seeded ZIP) and ``missing/`` (seeds
    without a passing page).  Returns the tables as DataFrames.
    """
    spark = pages.sparkSession
    run_id = run_id or uuid.uuid4().hex
    good, rejected = store_profiled(zips.profiled_pages(pages, only_usable=False),
                                    os.path.join(out_dir, "profiles", run_id))
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", run_id))
    seeds = seed_zips(postal)
    candidates = zip_profile_rows(good).join(seeds, "zip_code", "left_semi")
    current = latest_profiles(spark, out_dir, "zip_code").merge(
        candidates, lambda rows: latest_per_key(rows, "zip_code"))
    missing = seeds.join(current.select("zip_code"), "zip_code", "left_anti")
    missing.write.mode("overwrite").parquet(os.path.join(out_dir, "missing", run_id))
    return {"current": current,
            "quarantine": spark.read.parquet(os.path.join(out_dir, "quarantine", run_id)),
            "missing": spark.read.parquet(os.path.join(out_dir, "missing", run_id))}


def zip_profile_load_columns(current: DataFrame) -> DataFrame:
    return current.select("zip_code", "page_id", "fetched_at", "state", "county",
                          "cost_of_living", "population_2016", "household_income")


# --- county profiles ----------------------------------------------------------------

COUNTY_CURRENT_COLS = {
    "population_2016": "profile.population.y2016.total",
    "cost_of_living": "profile.cost_of_living",
    "median_household_income": "profile.household.median_household_income.county",
}


def county_profile_rows(good: DataFrame) -> DataFrame:
    return good.select("county_name", "page_id", "fetched_at",
                       *[F.col(c).alias(n) for n, c in COUNTY_CURRENT_COLS.items()], "profile")


def current_county_profiles(county_pages: DataFrame) -> DataFrame:
    """Current summary columns of every county with a validating page (no list filter)."""
    good, _ = counties.split_valid_pages(counties.profiled_pages(county_pages))
    return latest_per_key(county_profile_rows(good).drop("profile"), "county_name")


def load_county_profiles(lines: DataFrame, county_pages: DataFrame, out_dir: str,
                         run_id: str | None = None) -> dict[str, DataFrame]:
    """County lists plus county archive into the current county table
    (same layout and guarantees as :func:`load_zip_profiles`)."""
    spark = county_pages.sparkSession
    run_id = run_id or uuid.uuid4().hex
    good, rejected = store_profiled(counties.profiled_pages(county_pages, only_usable=False),
                                    os.path.join(out_dir, "profiles", run_id))
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", run_id))
    listed = county_seed_load(lines).select(F.col("stem").alias("county_name"))
    candidates = county_profile_rows(good).join(listed, "county_name", "left_semi")
    current = latest_profiles(spark, out_dir, "county_name").merge(
        candidates, lambda rows: latest_per_key(rows, "county_name"))
    missing = listed.join(current.select("county_name"), "county_name", "left_anti")
    missing.write.mode("overwrite").parquet(os.path.join(out_dir, "missing", run_id))
    return {"current": current,
            "quarantine": spark.read.parquet(os.path.join(out_dir, "quarantine", run_id)),
            "missing": spark.read.parquet(os.path.join(out_dir, "missing", run_id))}


def county_profile_load_columns(current: DataFrame) -> DataFrame:
    return current.select("county_name", "page_id", "fetched_at", "population_2016",
                          "cost_of_living", "median_household_income")


# --- storing profiles -----------------------------------------------------------------

def write_profiles(profiles: DataFrame, out_dir: str, partition_by: str | None = None
                   ) -> tuple[str, str]:
    """Store nested profiles as Parquet and as JSON that keeps NULL fields.

    ``profiles`` has ``page_id``, ``zip_code`` and a ``profile`` struct; the
    profile's fields become top-level fields of both copies, with identical
    names.  ``partition_by`` (for example ``"state"``) lays both copies out
    in one folder per value; the column then lives in the folder names.
    Returns the two folder paths.
    """
    flat = profiles.select("page_id", "zip_code", "profile.*")
    pq, js = os.path.join(out_dir, "parquet"), os.path.join(out_dir, "json")
    w = flat.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(pq)
    # The JSON copy starts from the written table, so pages are parsed once.
    written = flat.sparkSession.read.schema(flat.schema).parquet(pq)
    w = written.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.json(js)
    return pq, js


def null_field_count(json_line: Column) -> Column:
    """Number of top-level fields stored as explicit JSON null in one line."""
    m = F.from_json(json_line, "map<string,string>")
    return F.size(F.filter(F.map_values(m), lambda v: v.isNull()))


def read_json_profiles(spark: SparkSession, json_dir: str, schema) -> DataFrame:
    """Read the JSON copy back with the Parquet copy's schema, adding
    ``null_fields`` from the raw lines."""
    typed = spark.read.schema(schema).json(json_dir)
    raw = (spark.read.text(json_dir)
           .select(F.get_json_object("value", "$.page_id").cast("bigint").alias("page_id"),
                   null_field_count(F.col("value")).alias("null_fields")))
    return typed.join(raw, "page_id")

