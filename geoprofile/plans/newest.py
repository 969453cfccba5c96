"""Newest values per place, picked figure by figure from all archived pages.

A page that fails validation, or lacks one figure, can still give the others.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoprofile.functions import text as tx
from geoprofile.operators.extract import first_hit
from geoprofile.plans import counties, zips
from geoprofile.plans.rules import ZIP_FIELDS
from geoprofile.plans.seeds import postal_seed_load

#: Per figure, its ZIP value (a label, or the ZIP side of a comparison) and its county value.
FILLED = {
    "cost_of_living": "cost_of_living", "population_density": "population_density",
    "household_income": "median_household_income_county", "median_house_condo_value": "median_house_condo_value_county",
    "avg_household_size": "avg_household_size_county", "median_resident_age": "county_median_age"}
COUNTY_SECTIONS = ["cost-of-living", "population-density", "household-prices", "median-age"]


def _zip_value(name: str) -> Column:
    return zips.value(name) if ZIP_FIELDS[name].shape == "NEXT" else zips.pair_value(name)[0]


def newest_values(pages: DataFrame, place: str, values: dict[str, Column]) -> DataFrame:
    """Per place and figure: value, page_id and fetched_at of the newest page that has the value.

    All figures come from one aggregate that keeps a single page each, so a place with very
    many fetches is reduced before the shuffle.
    """
    typed = pages.select(place, "page_id", "fetched_at", *[c.cast("double").alias(n) for n, c in values.items()])
    newest = [F.max_by(F.struct(F.lit(n).alias("figure"), F.col(n).alias("value"), "page_id", "fetched_at"),
                       F.when(F.col(n).isNotNull(), F.struct("fetched_at", "page_id"))).alias(n) for n in values]
    found = typed.groupBy(place).agg(*newest)
    return found.select(place, F.inline(F.array_compact(F.array(*values))))


def zip_figures_filled(postal: DataFrame, zip_pages: DataFrame, county_pages: DataFrame) -> DataFrame:
    """Six key figures of every seeded ZIP, from any of its pages, else from its county's.

    ``source`` tells which (zip, county or none); page_id and fetched_at are those of the
    page used.  A county is matched by name and state, whatever the case.
    """
    parsed = zips.parse_pages(zip_pages, zips.zip_rules(FILLED)).withColumn("zip_code", tx.url_segment(F.col("url")))
    own = newest_values(parsed, "zip_code", {n: _zip_value(n) for n in FILLED})
    parsed = counties.county_hits(county_pages, COUNTY_SECTIONS).withColumn("stem", F.lower("county_name"))
    of_county = newest_values(parsed, "stem", {n: counties.single(c) for n, c in FILLED.items()})

    used = lambda found, by: found.select(by, "figure", F.struct("value", "page_id", "fetched_at").alias(f"by_{by}"))
    seeds = postal_seed_load(postal).select(
        "zip_code", F.lower(F.concat("county", F.lit("_County-"), "state")).alias("stem"),
        F.explode(F.array(*map(F.lit, FILLED))).alias("figure"))
    rows = (seeds.join(used(own, "zip_code"), ["zip_code", "figure"], "left")
            .join(used(of_county, "stem"), ["stem", "figure"], "left"))
    source = F.when(F.col("by_zip_code").isNotNull(), "zip").when(F.col("by_stem").isNotNull(), "county").otherwise("none")
    best = F.coalesce("by_zip_code", "by_stem")
    return rows.select("zip_code", "figure", best["value"].alias("value"), source.alias("source"),
                       best["page_id"].alias("page_id"), best["fetched_at"].alias("fetched_at"))


# --- yearly series -------------------------------------------------------------------------

#: Figures whose labels name a year, by the fields that hold them; the first one counts when both name a year.
YEARLY = {"population": ["population_2016", "population_2010"], "cost_of_living": ["cost_of_living"],
          "household_income": ["household_income"], "median_house_condo_value": ["median_house_condo_value"],
          "residents_below_poverty": ["residents_below_poverty"]}
YEAR = r"[0-9]{4}"


def named_years(pages: DataFrame) -> list[str]:
    """All years that labels of yearly figures name anywhere in the archive: at most 10,000."""
    labels = [re.escape(ZIP_FIELDS[f].label) for fields in YEARLY.values() for f in fields]
    pattern = "|".join("(?:" + re.sub(YEAR, lambda _: YEAR, label) + ")" for label in labels)
    found = zips.usable(pages).select(F.explode(F.regexp_extract_all("html", F.lit(pattern), F.lit(0))).alias("label"))
    years = found.select(F.regexp_extract("label", YEAR, 0).alias("year")).distinct().collect()
    return sorted(r.year for r in years)


def zip_yearly_figures(pages: DataFrame) -> DataFrame:
    """Each ZIP's figures by the year that their label names, with the yearly growth since the year before.

    The value of a year comes from the newest page that has one.  ``growth`` is NULL for
    a series' first year and unless both values are above 0.
    """
    rules, values = [], []
    for year in named_years(pages):
        for figure, fields in YEARLY.items():
            found = []
            for name in fields:
                field = ZIP_FIELDS[name]
                rule_id = f"{name}@{year}"
                rules.append((rule_id, field.shape, re.sub(YEAR, year, field.label), dict(field.params)))
                found.append(tx.parse(field.fmt, first_hit(rule_id if field.shape == "NEXT" else rule_id + ".local")))
            values.append(F.struct(F.lit(figure).alias("figure"), F.lit(int(year)).alias("year"),
                                   F.coalesce(*found).cast("double").alias("value")))
    if not rules:
        values.append(F.struct(F.lit("").alias("figure"), F.lit(0).alias("year"), F.lit(None).cast("double").alias("value")))
    parsed = zips.parse_pages(pages, rules).select(
        tx.url_segment(F.col("url")).alias("zip_code"), "page_id", "fetched_at", F.inline(F.array(*values)))
    newest = F.max_by(F.struct("value", "page_id"), F.struct("fetched_at", "page_id")).alias("newest")
    series = (parsed.where("value is not null").groupBy("zip_code", "figure", "year").agg(newest)
              .select("zip_code", "figure", "year", "newest.*"))
    # A series has one row per year at most.
    before = Window.partitionBy("zip_code", "figure").orderBy("year")
    last, years = F.lag("value").over(before), F.col("year") - F.lag("year").over(before)
    growth = F.when((last > 0) & (F.col("value") > 0), F.pow(F.col("value") / last, F.lit(1.0) / years) - 1)
    return series.select("zip_code", "figure", "year", "value", "page_id", growth.alias("growth"))
