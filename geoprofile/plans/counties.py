"""County profile jobs: topic tables, full nested profiles and rejects.

County pages address every value by section id and position (there are no
labels to search for), and every value is required.  As for ZIP pages, each
page is parsed once (:func:`county_hits`) and each topic is a set of column
expressions over the ``hits`` map, shared by topic, profile and load jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprofile.functions import text as tx
from geoprofile.operators.extract import hit
from geoprofile.plans.rules import (COUNTY_DWELLINGS, COUNTY_HOUSEHOLD_PAIRS, COUNTY_INDUSTRIES,
                                    COUNTY_RACES, COUNTY_WORKER_TYPES, county_rules)
from geoprofile.plans.zips import flatten_scalars, parse_distinct


def county_name_col(url: Column) -> Column:
    """URL stem of a county page (``Pinal_County-AZ``), ``%20`` read as a space."""
    return F.regexp_replace(tx.url_segment(url), "%20", " ")


def county_hits(pages: DataFrame, sections=None, only_usable: bool | str = True) -> DataFrame:
    """Parse each distinct archived county page once; adds ``county_name``,
    ``has_html`` and ``hits`` and drops the HTML."""
    parsed = parse_distinct(pages, county_rules(sections), only_usable)
    return parsed.withColumn("county_name", county_name_col(F.col("url")))


# --- raw values by section and position ------------------------------------

def nodes(section: str, path: str) -> Column:
    """All text nodes of ``path`` under the section, blank ones included."""
    return hit(f"sec.{section}.{path}")


def node(section: str, path: str, i: int) -> Column:
    """Text node ``#i`` (0-based) of ``path``; negative counts from the end."""
    arr = nodes(section, path)
    return F.get(arr, i) if i >= 0 else F.try_element_at(arr, F.lit(i))


def cell(section: str, row: int, col: int, div: int | None = None) -> Column:
    path = (f"div[{div}]/" if div else "div/") + f"table/tr[{row}]/td[{col}]"
    return node(section, path, 0)


# (field, raw column, format) of every single county value.
def _singles() -> list[tuple[str, Column, str]]:
    out = [
        ("housing_mortgage_loan", node("housing", "text", 0), "count"),
        ("housing_free_clear", node("housing", "text", 2), "count"),
        ("housing_houses_condos_2000", node("housing", "text", 4), "count"),
        ("land_area_sq_mi", node("population-density", "p", 0), "unit"),
        ("water_area_sq_mi", node("population-density", "p", 1), "unit"),
        ("population_density", node("population-density", "p", 2), "unit"),
        ("cost_of_living", node("cost-of-living", "text", 0), "number"),
        ("county_median_age", cell("median-age", 1, 2), "unit"),
        ("state_median_age", cell("median-age", 2, 2), "unit"),
        ("males_num", cell("population-by-sex", 1, 1), "count"),
        ("males_per", cell("population-by-sex", 1, 2), "paren-percent"),
        ("females_num", cell("population-by-sex", 2, 1), "count"),
        ("females_per", cell("population-by-sex", 2, 2), "paren-percent"),
        ("median_mon_cost_w_mortgage", node("household-prices", "text", -5), "money"),
        ("median_mon_cost_mortgage", node("household-prices", "text", -3), "money"),
    ]
    for i, name in enumerate(COUNTY_INDUSTRIES):
        out.append((name, node("employment-structure", "p", i), "paren-percent"))
    for i, name in enumerate(COUNTY_WORKER_TYPES):
        out.append((name, node("employment-structure", "div/ul/li", i), "percent"))
    for name, div, fmt in COUNTY_HOUSEHOLD_PAIRS:
        out.append((name + "_county", cell("household-prices", 1, 2, div), fmt))
        out.append((name + "_state", cell("household-prices", 2, 2, div), fmt))
    return out


def single(name: str) -> Column:
    for n, raw, fmt in _singles():
        if n == name:
            return tx.parse(fmt, raw)
    raise KeyError(name)


def population_parts() -> dict[str, Column]:
    parts = tx.compound_parts("population", node("population", "text", 0))
    return {k: v.cast("bigint") for k, v in parts.items()}


def renter_parts() -> dict[str, Column]:
    parts = tx.compound_parts("count-was", node("housing", "text", 6))
    return {k: v.cast("bigint") for k, v in parts.items()}


def income_1999() -> Column:
    """Median household income in 1999, read from the first direct text node
    of the section written as ``($40,100 in 1999)``; NULL when there is none."""
    texts = F.coalesce(nodes("household-prices", "text"), F.array().cast("array<string>"))
    return tx.parse_past_money(F.get(F.filter(
        texts, lambda x: tx.parse_past_money(x).isNotNull()), 0))


def _positioned(section: str, value_path: str, label_path: str, names, fmt: str) -> Column:
    """``array<struct<pos, name, label, raw, percent>>`` of the first
    ``len(names)`` items, named by position."""
    vals, labels = nodes(section, value_path), nodes(section, label_path)
    return F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("name"),
                              F.get(labels, i).alias("label"), F.get(vals, i).alias("raw"),
                              tx.parse(fmt, F.get(vals, i)).alias("percent"))
                     for i, n in enumerate(names)])


def race_items() -> Column:
    return _positioned("races", "div/ul/li", "div/ul/li/b", COUNTY_RACES, "paren-percent")


def employment_items() -> Column:
    return F.concat(
        _positioned("employment-structure", "p", "p/b", COUNTY_INDUSTRIES, "paren-percent"),
        _positioned("employment-structure", "div/ul/li", "div/ul/li/b", COUNTY_WORKER_TYPES,
                    "percent"))


def n_dwellings() -> Column:
    return F.coalesce(F.get(nodes("household-prices", "blockquote/div#n"), 0).cast("int"),
                      F.lit(0))


def dwelling_items() -> Column:
    """``array<struct<pos, name, label, county_raw, state_raw>>`` for every
    price block; blocks after the sixth get a NULL name."""
    names = F.array(*[F.lit(n) for n in COUNTY_DWELLINGS])

    def item(k):
        base = F.concat(F.lit("sec.household-prices.blockquote/div["), k.cast("string"))
        return F.struct(
            (k - 1).alias("pos"), F.get(names, k - 1).alias("name"),
            F.get(F.try_element_at(F.col("hits"), F.concat(base, F.lit("]/b"))), 0).alias("label"),
            F.get(F.try_element_at(F.col("hits"), F.concat(base, F.lit("]/tr[1]"))), 0)
            .alias("county_raw"),
            F.get(F.try_element_at(F.col("hits"), F.concat(base, F.lit("]/tr[2]"))), 0)
            .alias("state_raw"))

    return F.when(n_dwellings() > 0, F.transform(F.sequence(F.lit(1), n_dwellings()), item)
                  ).otherwise(F.array().cast(
                      "array<struct<pos:int,name:string,label:string,county_raw:string,"
                      "state_raw:string>>"))


# --- topic jobs ---------------------------------------------------------------

def _topic(pages: DataFrame, sections, cols: dict[str, Column]) -> DataFrame:
    h = county_hits(pages, sections)
    return h.select("page_id", "county_name", *[c.alias(k) for k, c in cols.items()])


def county_population(pages: DataFrame) -> DataFrame:
    """2016 population with urban and rural shares, and 2000 population."""
    p = population_parts()
    return _topic(pages, ["population"], {"total_2016": p["total"], "urban_percent": p["urban"],
                                          "rural_percent": p["rural"],
                                          "total_2000": p["total_2000"]})


def county_housing(pages: DataFrame) -> DataFrame:
    """Owner and renter housing counts for 2010 and 2000."""
    r = renter_parts()
    return _topic(pages, ["housing"], {
        "mortgage_loan": single("housing_mortgage_loan"),
        "free_clear": single("housing_free_clear"),
        "houses_condos_2000": single("housing_houses_condos_2000"),
        "renter_apt_2010": r["count"], "renter_apt_2000": r["was"]})


def county_density(pages: DataFrame) -> DataFrame:
    """Land area, water area and population density."""
    names = ["land_area_sq_mi", "water_area_sq_mi", "population_density"]
    return _topic(pages, ["population-density"], {n: single(n) for n in names})


def county_cost_of_living(pages: DataFrame) -> DataFrame:
    """Cost-of-living index."""
    return _topic(pages, ["cost-of-living"], {"cost_of_living": single("cost_of_living")})


def county_median_age(pages: DataFrame) -> DataFrame:
    """County and state median resident age."""
    return _topic(pages, ["median-age"], {"county_median_age": single("county_median_age"),
                                          "state_median_age": single("state_median_age")})


def county_population_by_sex(pages: DataFrame) -> DataFrame:
    """Male and female counts and percents."""
    names = ["males_num", "males_per", "females_num", "females_per"]
    return _topic(pages, ["population-by-sex"], {n: single(n) for n in names})


def county_households(pages: DataFrame) -> DataFrame:
    """Household size, income, rent and home value against the state, with
    monthly owner costs and 1999 income."""
    cols = {}
    for name, _, _ in COUNTY_HOUSEHOLD_PAIRS:
        cols[name + "_county"] = single(name + "_county")
        cols[name + "_state"] = single(name + "_state")
    cols["income_1999"] = income_1999()
    cols["median_mon_cost_w_mortgage"] = single("median_mon_cost_w_mortgage")
    cols["median_mon_cost_mortgage"] = single("median_mon_cost_mortgage")
    return _topic(pages, ["household-prices"], cols)


def county_races(pages: DataFrame) -> DataFrame:
    """Eight race shares named by position, with the page's labels and a completeness flag."""
    h = county_hits(pages, ["races"])
    items = race_items()
    present = F.filter(items, lambda x: x["raw"].isNotNull())
    complete = F.size(present) == len(COUNTY_RACES)
    return (h.select("page_id", complete.alias("complete"), F.explode(present).alias("x"))
            .select("page_id", "x.name", "x.label", "x.percent", "complete"))


def county_employment(pages: DataFrame) -> DataFrame:
    """Shares of three industries and four worker types, with the page's labels."""
    h = county_hits(pages, ["employment-structure"])
    present = F.filter(employment_items(), lambda x: x["raw"].isNotNull())
    return (h.select("page_id", F.explode(present).alias("x"))
            .select("page_id", "x.name", "x.label", "x.percent"))


def county_mean_prices(pages: DataFrame) -> DataFrame:
    """County and state mean price for six dwelling types, named by position."""
    h = county_hits(pages, ["household-prices"])
    named = F.filter(dwelling_items(), lambda x: x["name"].isNotNull()
                     & (x["county_raw"].isNotNull() | x["state_raw"].isNotNull()))
    return (h.select("page_id", F.explode(named).alias("x"))
            .select("page_id", F.col("x.name").alias("dwelling"), "x.label",
                    tx.parse_money(F.col("x.county_raw")).alias("county"),
                    tx.parse_money(F.col("x.state_raw")).alias("state")))


# --- the full profile ------------------------------------------------------------

def _cs(county: Column, state: Column) -> Column:
    return F.struct(county.alias("county"), state.alias("state"))


def profile_struct() -> Column:
    """The nested county profile of one page (fields NULL when absent)."""
    p, r = population_parts(), renter_parts()
    races = race_items()
    emp = employment_items()
    dw = dwelling_items()

    def pos_val(arr, i):
        return F.get(arr, i)["percent"]

    def price(i):
        x = F.get(dw, i)
        return _cs(tx.parse_money(x["county_raw"]), tx.parse_money(x["state_raw"]))

    return F.struct(
        F.struct(F.struct(p["total"].alias("total"), p["urban"].alias("urban_percent"),
                          p["rural"].alias("rural_percent")).alias("y2016"),
                 F.struct(p["total_2000"].alias("total")).alias("y2000")).alias("population"),
        F.struct(F.struct(single("housing_mortgage_loan").alias("mortgage_loan"),
                          single("housing_free_clear").alias("free_clear"),
                          r["count"].alias("renter_apt")).alias("y2010"),
                 F.struct(single("housing_houses_condos_2000").alias("houses_condos"),
                          r["was"].alias("renter_apt")).alias("y2000")).alias("housing"),
        F.struct(*[single(n).alias(n) for n in ("land_area_sq_mi", "water_area_sq_mi",
                                                  "population_density")]).alias("density"),
        single("cost_of_living").alias("cost_of_living"),
        F.struct(F.struct(*[pos_val(emp, i).alias(n) for i, n in enumerate(COUNTY_INDUSTRIES)]
                          ).alias("industries"),
                 F.struct(*[pos_val(emp, len(COUNTY_INDUSTRIES) + i).alias(n)
                            for i, n in enumerate(COUNTY_WORKER_TYPES)]).alias("worker_types")
                 ).alias("employment"),
        F.struct(*[pos_val(races, i).alias(n) for i, n in enumerate(COUNTY_RACES)]).alias("races"),
        single("county_median_age").alias("county_median_age"),
        single("state_median_age").alias("state_median_age"),
        single("males_per").alias("males_per"), single("females_per").alias("females_per"),
        single("males_num").alias("males_num"), single("females_num").alias("females_num"),
        F.struct(
            *[_cs(single(n + "_county"), single(n + "_state")).alias(n)
              for n, _, _ in COUNTY_HOUSEHOLD_PAIRS],
            F.struct(*[price(i).alias(n) for i, n in enumerate(COUNTY_DWELLINGS)]).alias("mean_price"),
            single("median_mon_cost_w_mortgage").alias("median_mon_cost_w_mortgage"),
            single("median_mon_cost_mortgage").alias("median_mon_cost_mortgage"),
        ).alias("household"),
    )


# --- validation -------------------------------------------------------------------

def _err(cond: Column, field: str, reason: str, raw: Column | None = None) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason"),
                                 (raw if raw is not None else F.lit(None).cast("string")
                                  ).alias("raw")))


def _check(field: str, raw: Column, parsed: Column) -> list[Column]:
    return [_err(raw.isNull(), field, "missing"),
            _err(raw.isNotNull() & parsed.isNull(), field, "malformed", raw)]


def validation_errors() -> Column:
    """``array<struct<field, reason, raw>>``; every county value is required."""
    errs = []
    for name, raw, fmt in _singles():
        errs += _check(name, raw, tx.parse(fmt, raw))
    pop_raw = node("population", "text", 0)
    for part, c in population_parts().items():
        errs += _check("population_" + part, pop_raw, c)
    rent_raw = node("housing", "text", 6)
    for part, c in renter_parts().items():
        errs += _check("renter_apt_" + part, rent_raw, c)
    race_vals = nodes("races", "div/ul/li")
    bad_race = F.filter(F.coalesce(race_vals, F.array().cast("array<string>")),
                        lambda x: tx.parse_paren_percent(x).isNull())
    errs.append(_err(F.coalesce(F.size(race_vals), F.lit(0)) < len(COUNTY_RACES), "races",
                     "misaligned"))
    errs.append(_err(F.size(bad_race) > 0, "races", "malformed", F.get(bad_race, 0)))
    dw = dwelling_items()
    bad_price = F.filter(dw, lambda x: (x["pos"] < len(COUNTY_DWELLINGS)) & (
        tx.parse_money(x["county_raw"]).isNull() | tx.parse_money(x["state_raw"]).isNull()))
    errs.append(_err(n_dwellings() < len(COUNTY_DWELLINGS), "mean_price", "misaligned"))
    errs.append(_err(F.size(bad_price) > 0, "mean_price", "malformed",
                     F.coalesce(F.get(bad_price, 0)["county_raw"], F.get(bad_price, 0)["state_raw"])))
    out = F.array_compact(F.array(*errs))
    out = F.filter(out, lambda x, i: F.size(F.filter(
        out, lambda y, j: (j < i) & (y["field"] == x["field"]) & (y["reason"] == x["reason"]))) == 0)
    return F.when(~F.col("has_html"), F.array(F.struct(
        F.lit("html").alias("field"), F.lit("missing").alias("reason"),
        F.lit(None).cast("string").alias("raw")))).otherwise(out)


def profiled_pages(pages: DataFrame, only_usable: bool = True) -> DataFrame:
    h = county_hits(pages, None, only_usable=only_usable)
    return h.select("page_id", "url", "county_name", "fetched_at", "archived_at", "http_status",
                    validation_errors().alias("errors"), profile_struct().alias("profile"))


def split_valid_pages(profiled: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = profiled.where(F.size("errors") == 0)
    rejected = profiled.where(F.size("errors") > 0).select("page_id", "url", F.inline("errors"))
    return good, rejected


def county_page_rejects(pages: DataFrame) -> DataFrame:
    """Every county page failing validation, one row per field and reason."""
    return split_valid_pages(profiled_pages(pages, only_usable=False))[1]


def county_profiles(pages: DataFrame) -> DataFrame:
    """One validated county profile per usable page, flattened to scalars."""
    good, _ = split_valid_pages(profiled_pages(pages))
    return good.select("page_id", "county_name", "fetched_at", *flatten_scalars(good, "profile"))
