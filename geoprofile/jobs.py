"""Runnable jobs: each takes a SparkSession and the folder holding the
project's Parquet tables and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls.  They read the
tables with explicit schemas, call the DataFrame functions of
:mod:`geoprofile.plans`, and, for jobs that write tables (loads, profile
stores), write under the session's shared checkpoint folder in a new run
folder, then return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.plans import (analysis, archive, catchments, counties, extraction, fetch_list, figures,
                              loads, matching, model, newest, seeds, shortlist, topics, zips)
from geoprofile.sources.storage import run_folder
from geoprofile.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# --- seeds, frontiers and crime ------------------------------------------------------

def postal_seed_load(spark, base):
    return seeds.postal_seed_load(_t(spark, base, "postal_codes"))


def zip_frontier(spark, base):
    return seeds.zip_frontier(_t(spark, base, "postal_codes"))


def number_frontier(spark, base):
    return seeds.number_frontier(_t(spark, base, "postal_codes"))


def dedup_frontier(spark, base):
    return seeds.dedup_frontier(_t(spark, base, "postal_codes"))


def county_seed_load(spark, base):
    return seeds.county_seed_load(_t(spark, base, "county_lines"))


def county_frontier(spark, base):
    return seeds.county_frontier(_t(spark, base, "county_lines"))


def crime_index_load(spark, base):
    """Typed crime table written to a run folder, with its report of
    conflicting, unparsable and unseeded lines beside it."""
    crime, postal = _t(spark, base, "crime_rows"), _t(spark, base, "postal_codes")
    out = run_folder(spark, "crime_index_load")
    seeds.crime_index_load(crime, postal).write.parquet(os.path.join(out, "crime_index"))
    seeds.crime_orphans(crime, postal).write.parquet(os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "crime_index"))


def crime_orphans(spark, base):
    return seeds.crime_orphans(_t(spark, base, "crime_rows"), _t(spark, base, "postal_codes"))


def crime_by_county(spark, base):
    return seeds.crime_by_county(_t(spark, base, "crime_rows"), _t(spark, base, "postal_codes"))


# --- archive bookkeeping --------------------------------------------------------------

def page_keys(spark, base):
    return archive.page_keys(_t(spark, base, "zip_pages"), _t(spark, base, "county_pages"))


def archive_dedup(spark, base):
    return archive.archive_dedup(_t(spark, base, "zip_pages"))


def latest_zip_pages(spark, base):
    return archive.latest_zip_pages(_t(spark, base, "zip_pages"))


def attach_pages(spark, base):
    return archive.attach_pages(_t(spark, base, "postal_codes"), _t(spark, base, "zip_pages"))


def missing_pages(spark, base):
    return archive.missing_pages(_t(spark, base, "postal_codes"), _t(spark, base, "zip_pages"))


def archive_arrival_lag(spark, base):
    return archive.archive_arrival_lag(_t(spark, base, "zip_pages"),
                                       _t(spark, base, "county_pages"))


# --- extraction layers ----------------------------------------------------------------

def extract_page_hits(spark, base):
    return extraction.extract_page_hits(_t(spark, base, "zip_pages"),
                                        _t(spark, base, "county_pages"))


def extract_labelled_values(spark, base):
    return extraction.extract_labelled_values(_t(spark, base, "zip_pages"))


def extract_comparisons(spark, base):
    return extraction.extract_comparisons(_t(spark, base, "zip_pages"))


def extract_distributions(spark, base):
    return extraction.extract_distributions(_t(spark, base, "zip_pages"))


def extract_section_values(spark, base):
    return extraction.extract_section_values(_t(spark, base, "county_pages"))


def extract_links(spark, base):
    return extraction.extract_links(_t(spark, base, "zip_pages"))


def entries_to_maps(spark, base):
    return extraction.entries_to_maps(extract_distributions(spark, base))


def clean_measures(spark, base):
    return extraction.clean_measures(extract_labelled_values(spark, base))


def split_compound_measures(spark, base):
    return extraction.split_compound_measures(_t(spark, base, "zip_pages"),
                                              _t(spark, base, "county_pages"))


def clean_signed_money(spark, base):
    return extraction.clean_signed_money(extract_comparisons(spark, base))


def normalize_category_keys(spark, base):
    return extraction.normalize_category_keys(extract_distributions(spark, base))


# --- ZIP topic tables -----------------------------------------------------------------

def _zip(name):
    def job(spark, base):
        return getattr(zips, name)(_t(spark, base, "zip_pages"))
    job.__name__ = name
    job.__doc__ = getattr(zips, name).__doc__
    return job


zip_geography = _zip("zip_geography")
zip_nearest_locations = _zip("zip_nearest_locations")
zip_neighbors = _zip("zip_neighbors")
zip_cost_of_living = _zip("zip_cost_of_living")
zip_population = _zip("zip_population")
zip_population_by_sex = _zip("zip_population_by_sex")
zip_education = _zip("zip_education")
zip_marital_status = _zip("zip_marital_status")
zip_density = _zip("zip_density")
zip_housing = _zip("zip_housing")
zip_mean_prices = _zip("zip_mean_prices")
zip_races = _zip("zip_races")
zip_property_taxes = _zip("zip_property_taxes")
zip_income_taxes = _zip("zip_income_taxes")
zip_households = _zip("zip_households")
zip_income_distribution = _zip("zip_income_distribution")
zip_transportation = _zip("zip_transportation")
zip_travel_time = _zip("zip_travel_time")
zip_unemployment = _zip("zip_unemployment")
zip_working_in_county = _zip("zip_working_in_county")
zip_notable_locations = _zip("zip_notable_locations")
zip_occupation_earnings = _zip("zip_occupation_earnings")
zip_accidents = _zip("zip_accidents")
zip_school_enrollment = _zip("zip_school_enrollment")
zip_heating_fuel = _zip("zip_heating_fuel")
zip_profiles = _zip("zip_profiles")


def _quarantined(rejects, job):
    """Write rejects to a new quarantine table and read them back."""
    path = run_folder(rejects.sparkSession, job)
    rejects.write.parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def page_rejects(spark, base):
    """Quarantine table of the ZIP pages that fail validation, one row per field and reason."""
    return _quarantined(zips.page_rejects(_t(spark, base, "zip_pages")), "page_rejects")


# --- county topic tables --------------------------------------------------------------

def _county(name):
    def job(spark, base):
        return getattr(counties, name)(_t(spark, base, "county_pages"))
    job.__name__ = name
    job.__doc__ = getattr(counties, name).__doc__
    return job


county_population = _county("county_population")
county_housing = _county("county_housing")
county_density = _county("county_density")
county_cost_of_living = _county("county_cost_of_living")
county_employment = _county("county_employment")
county_races = _county("county_races")
county_median_age = _county("county_median_age")
county_population_by_sex = _county("county_population_by_sex")
county_households = _county("county_households")
county_mean_prices = _county("county_mean_prices")
county_profiles = _county("county_profiles")


def county_page_rejects(spark, base):
    """Quarantine table of the county pages that fail validation."""
    return _quarantined(counties.county_page_rejects(_t(spark, base, "county_pages")),
                        "county_page_rejects")


# --- loads and stores ------------------------------------------------------------------

def zip_profile_load(spark, base, out=None):
    """Load the archive into the profile tables in the folder ``out`` (default:
    a new one), merged over earlier loads there, and return the current table."""
    out = out or run_folder(spark, "zip_profile_load")
    res = loads.load_zip_profiles(_t(spark, base, "postal_codes"), _t(spark, base, "zip_pages"),
                                  out)
    return loads.zip_profile_load_columns(res["current"])


def county_profile_load(spark, base, out=None):
    """The same for counties."""
    out = out or run_folder(spark, "county_profile_load")
    res = loads.load_county_profiles(_t(spark, base, "county_lines"),
                                     _t(spark, base, "county_pages"), out)
    return loads.county_profile_load_columns(res["current"])


def write_profiles(spark, base):
    """Validated profiles of all usable pages, stored as nested Parquet and as
    JSON with NULL fields kept, then read back from the JSON copy."""
    good, _ = zips.split_valid_pages(zips.profiled_pages(_t(spark, base, "zip_pages")))
    out = run_folder(spark, "write_profiles")
    pq, js = loads.write_profiles(good.select("page_id", "zip_code", "profile"), out)
    schema = spark.read.parquet(pq).schema
    back = loads.read_json_profiles(spark, js, schema)
    return back.select("page_id", "zip_code", "cost_of_living",
                       F.col("population_info.total.y2016").alias("population_2016"),
                       "null_fields")


# --- analysis ---------------------------------------------------------------------------

def _zip_current(spark, base, *parts):
    """Current ZIP profiles with only the named parts of the profile."""
    return loads.current_zip_profiles(_t(spark, base, "zip_pages"), parts)


def zip_feature_rows(spark, base):
    listed = seeds.county_seed_load(_t(spark, base, "county_lines")).select(F.col("stem").alias("county_name"))
    county_current = loads.current_county_profiles(_t(spark, base, "county_pages"))
    return analysis.zip_feature_rows(seeds.postal_seed_load(_t(spark, base, "postal_codes")),
                                     _zip_current(spark, base), _t(spark, base, "crime_rows"),
                                     county_current.join(listed, "county_name", "left_semi"))


def county_rollup_from_zips(spark, base):
    return analysis.county_rollup_from_zips(
        _zip_current(spark, base, "population_info", "household_info"))


def zip_income_vs_state(spark, base):
    return analysis.zip_income_vs_state(_zip_current(spark, base, "household_info"))


def state_income_quantiles(spark, base):
    return analysis.state_income_quantiles(_zip_current(spark, base))


def county_distinct_zips_approx(spark, base):
    return analysis.county_distinct_zips_approx(_t(spark, base, "zip_pages"))


def neighbor_averages(spark, base):
    return analysis.neighbor_averages(_t(spark, base, "zip_pages"))


def zip_neighbor_components(spark, base):
    return analysis.zip_neighbor_components(_t(spark, base, "zip_pages"))


def zip_county_mismatch(spark, base):
    return analysis.zip_county_mismatch(_t(spark, base, "postal_codes"),
                                        _t(spark, base, "zip_pages"))


def page_fetch_history(spark, base):
    return analysis.page_fetch_history(_t(spark, base, "zip_pages"))


def topic_coverage(spark, base):
    return analysis.topic_coverage(_t(spark, base, "zip_pages"))


def crime_index_model(spark, base):
    postal = _t(spark, base, "postal_codes")
    crime = seeds.crime_values(_t(spark, base, "crime_rows"))
    parts = sorted({path.split(".")[1] for path in model.FEATURES.values()})
    current = _zip_current(spark, base, *parts)
    return model.crime_index_model(seeds.postal_seed_load(postal), current, crime)


def county_population_check(spark, base):
    return analysis.county_population_check(
        _zip_current(spark, base), loads.current_county_profiles(_t(spark, base, "county_pages")))


def reject_trends(spark, base):
    pages = _t(spark, base, "zip_pages")
    return analysis.reject_trends(zips.page_rejects(pages), pages)


def zip_profile_changes(spark, base):
    return analysis.zip_profile_changes(_t(spark, base, "zip_pages"))


def zip_topic_load(spark, base, out=None):
    """Load all ZIP topic tables into the folder ``out`` (default: a new one), merged over
    earlier loads there, and list their values."""
    tables = topics.load_zip_topics(_t(spark, base, "zip_pages"), out or run_folder(spark, "zip_topic_load"))
    return topics.topic_values(tables)


def zip_figures_filled(spark, base):
    return newest.zip_figures_filled(_t(spark, base, "postal_codes"), _t(spark, base, "zip_pages"),
                                     _t(spark, base, "county_pages"))


def zip_yearly_figures(spark, base):
    return newest.zip_yearly_figures(_t(spark, base, "zip_pages"))


def next_fetch_list(spark, base):
    return fetch_list.next_fetch_list(*[_t(spark, base, t) for t in (
        "postal_codes", "county_lines", "zip_pages", "county_pages")])


def _location_features(spark, base):
    return catchments.location_features(_t(spark, base, "postal_codes"), _zip_current(spark, base),
                                        _t(spark, base, "crime_rows"))


def zip_catchments(spark, base):
    return catchments.zip_catchments(_location_features(spark, base))


def metro_areas(spark, base):
    return catchments.metro_areas(_location_features(spark, base))


def zip_segments(spark, base):
    return figures.zip_segments(figures.current_figures(_t(spark, base, "zip_pages")))


def figure_correlations(spark, base):
    return figures.figure_correlations(figures.current_figures(_t(spark, base, "zip_pages"), _t(spark, base, "crime_rows")))


def location_variance(spark, base):
    return figures.location_variance(figures.current_figures(_t(spark, base, "zip_pages"), _t(spark, base, "crime_rows")))


def crime_matched_zips(spark, base):
    return matching.crime_matched_zips(figures.current_figures(_t(spark, base, "zip_pages"), _t(spark, base, "crime_rows")))


def location_shortlist(spark, base):
    return shortlist.location_shortlist(_location_features(spark, base))
