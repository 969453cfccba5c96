"""ZIP-code profile jobs: topic tables, full nested profiles and rejects.

Every job starts from the ``hits`` map of each parsed page and then only uses
built-in expressions.  Topic
columns are written once here and shared by the topic jobs and the profile
job, so a profile never joins topic tables back together.
"""

from __future__ import annotations

import contextlib
import contextvars
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoprofile.functions import text as tx
from geoprofile.operators.extract import extract_page_hits, first_hit, hit
from geoprofile.plans.rules import ZIP_FIELDS, ZIP_LISTS, ZIP_PAIRS, ZIP_SINGLE, zip_rules

PAGE_COLS = ["page_id", "url", "fetched_at", "archived_at", "http_status", "html"]


def usable(pages: DataFrame) -> DataFrame:
    """Fetches that can hold a profile: status 200 and a non-empty body."""
    return pages.where((F.col("http_status") == 200) & tx.non_empty(F.col("html")))


def select_pages(pages: DataFrame, only_usable: bool | str = True) -> DataFrame:
    """``True``: usable fetches; ``"html"``: any page with a body; ``False``: all."""
    df = pages.select(*PAGE_COLS)
    if only_usable == "html":
        return df.where(tx.non_empty(F.col("html")))
    return usable(df) if only_usable else df


def zip_hits(pages: DataFrame, names=None, only_usable: bool | str = True,
             label_year: dict | None = None) -> DataFrame:
    """Parse each distinct archived ZIP page once.

    Returns the page columns without ``html`` plus ``zip_code`` (from the
    requested URL), ``has_html`` and ``hits``.  Every job here also takes such a
    table in place of pages: store ``zip_hits(pages, only_usable=False)`` once,
    and all topic tables can be made from it without parsing again.
    """
    parsed = parse_distinct(pages, zip_rules(names, label_year), only_usable)
    return parsed.withColumn("zip_code", tx.url_segment(F.col("url")))


def parse_pages(pages: DataFrame, rules, only_usable: bool | str = True, as_fields: bool = False) -> DataFrame:
    """One parsed row per archived row, copies of a record included, whatever the
    size of the archive.  Pages that have ``hits`` are parsed already and only filtered;
    else ``as_fields`` makes ``hits`` a struct."""
    if "hits" in pages.columns:
        with_html = pages.where("has_html") if only_usable else pages
        return with_html.where("http_status = 200") if only_usable is True else with_html
    df = select_pages(pages, only_usable).withColumn("has_html", tx.non_empty(F.col("html")))
    return extract_page_hits(df, rules, as_fields=as_fields)


def parse_distinct(pages: DataFrame, rules, only_usable: bool | str = True) -> DataFrame:
    """One parsed row per archived record.

    Copies of a record are parsed too and dropped afterwards by their id, so
    the shuffle carries the values found and never a page body.
    """
    parsed = parse_pages(pages, rules, only_usable)
    return parsed if "hits" in pages.columns else parsed.dropDuplicates(["page_id"])


def page_values(pages: DataFrame, names, values: Sequence[Column | str],
                only_usable: bool | str = True, label_year: dict | None = None) -> DataFrame:
    """``page_id`` and ``values`` of each distinct archived ZIP page.

    Copies of a record are dropped after the values are picked, so that only
    these are shuffled and not everything found on the page.
    """
    parsed = parse_pages(pages, zip_rules(names, label_year), only_usable)
    picked = parsed.withColumn("zip_code", tx.url_segment(F.col("url"))).select("page_id", *values)
    return picked if "hits" in pages.columns else picked.dropDuplicates(["page_id"])


# --- where raw values come from -----------------------------------------------
#
# Topic jobs read raw values straight from the ``hits`` map.  The profile job
# reads hundreds of them and pairs lists with nested array functions, which
# Spark evaluates element by element; there, raw values, list entries and
# header links are first selected once as columns (see :func:`raw_columns`),
# and the expressions below are built over those columns inside
# ``with from_columns():``.

_FROM_COLUMNS = contextvars.ContextVar("zip_raw_from_columns", default=False)


@contextlib.contextmanager
def from_columns():
    token = _FROM_COLUMNS.set(True)
    try:
        yield
    finally:
        _FROM_COLUMNS.reset(token)


def _cols() -> bool:
    return _FROM_COLUMNS.get()


# --- single values ----------------------------------------------------------

def raw(name: str) -> Column:
    return F.col("r_" + name) if _cols() else first_hit(name)


def value(name: str) -> Column:
    """Typed value of a single-value field (NULL when absent or malformed)."""
    f = ZIP_FIELDS[name]
    return tx.parse(f.fmt, raw(name))


def compound(name: str) -> dict[str, Column]:
    return tx.compound_parts(ZIP_FIELDS[name].fmt, raw(name))


def pair_raw(name: str) -> tuple[Column, Column]:
    if _cols():
        return F.col("rl_" + name), F.col("rs_" + name)
    return first_hit(name + ".local"), first_hit(name + ".state")


def pair_value(name: str) -> tuple[Column, Column]:
    f = ZIP_FIELDS[name]
    local, state = pair_raw(name)
    if f.fmt == "signed":
        return tx.signed_money(local)[0], tx.signed_money(state)[0]
    if f.fmt == "percent-money":
        lp, sp = tx.compound_parts(f.fmt, local), tx.compound_parts(f.fmt, state)
        return lp, sp
    return tx.parse(f.fmt, local), tx.parse(f.fmt, state)


# --- list blocks --------------------------------------------------------------

def _size(c: Column) -> Column:
    return F.coalesce(F.size(c), F.lit(0))


def _or_empty(texts: Column) -> Column:
    return F.coalesce(texts, F.array().cast("array<string>"))


def list_parts(name: str) -> dict[str, Column]:
    """Raw arrays of a list block: ``label``, ``value`` and, by shape, ``state``
    or ``percent``, plus ``n`` (entries paired) and ``misaligned``."""
    f = ZIP_FIELDS[name]
    if f.shape == "TITLED":
        # A title without a local value gives no entry, and a missing state value is NULL.
        labels, local, state = hit(name + ".label"), hit(name + ".local"), hit(name + ".state")
        return {"label": labels, "value": local, "state": state,
                "n": F.least(_size(labels), _size(local)),
                "misaligned": (_size(local) < _size(labels)) | (_size(state) < _size(labels))}
    labels, values = hit(name + ".label"), hit(name + ".value")
    n = _size(labels)
    parts = {"label": labels, "value": values, "n": n, "misaligned": _size(values) < n}
    if f.shape == "LI_DUAL":
        pct = hit(name + ".percent")
        parts["percent"] = pct
        parts["misaligned"] = parts["misaligned"] | (_size(pct) < n)
    return parts


def misaligned(name: str) -> Column:
    return F.col("m_" + name) if _cols() else list_parts(name)["misaligned"]


def list_entries(name: str) -> Column:
    """``array<struct<pos, label, key, raw, ...>>`` of a list block, paired by
    position; empty when absent, or when misaligned and not made of titled
    charts.  Not yet de-duplicated."""
    if _cols():
        return F.col("e_" + name)
    f = ZIP_FIELDS[name]
    p = list_parts(name)

    arrays = F.struct(*[_or_empty(p[k]).alias(k) for k in ("label", "value", "state", "percent") if k in p],
                      p["n"].alias("n"), p["misaligned"].alias("misaligned"))

    def entries(b):
        def entry(x, i):
            fields = [i.alias("pos"), x.alias("label"), tx.key_for(f.key_style, x).alias("key"),
                      F.get(b["value"], i).alias("raw")]
            fields += [F.get(b[k], i).alias(k + "_raw") for k in ("state", "percent") if k in p]
            return F.struct(*fields)

        paired = F.transform(b["label"], entry)
        if f.shape == "TITLED":
            return F.filter(paired, lambda x: x["pos"] < b["n"])
        return F.when(b["misaligned"], F.filter(paired, lambda x: F.lit(False))).otherwise(paired)

    return tx.bound(arrays, entries)


def last_per_key(entries: Column) -> Column:
    """Keep the last entry of each key (a repeated category overwrites)."""
    return F.filter(entries, lambda x, i: F.size(
        F.filter(entries, lambda y, j: (j > i) & (y["key"] == x["key"]))) == 0)


def parsed_entries(name: str) -> Column:
    """De-duplicated entries with typed ``value`` (and ``state``/``percent``)."""
    f = ZIP_FIELDS[name]

    def typed(x):
        fields = [x["pos"], x["label"], x["key"], tx.parse(f.fmt, x["raw"]).alias("value")]
        if f.shape == "TITLED":
            fields.append(tx.parse(f.fmt, x["state_raw"]).alias("state"))
        if f.shape == "LI_DUAL":
            fields.append(tx.parse_percent(x["percent_raw"]).alias("percent"))
        return F.struct(*fields)

    return tx.bound(list_entries(name), lambda ents: F.transform(last_per_key(ents), typed))


def entries_map(name: str, value_expr=None) -> Column:
    """``map<key, value>`` of a list block (last repeat wins)."""
    ents = parsed_entries(name)
    value_expr = value_expr or (lambda x: x["value"])
    return F.map_from_entries(F.transform(ents, lambda x: F.struct(x["key"], value_expr(x))))


# --- header links -------------------------------------------------------------

def header_links() -> Column:
    """``array<struct<pos, text, href, small, name, state, has_comma>>``."""
    if _cols():
        return F.col("links")
    found = F.struct(_or_empty(hit("header.text")).alias("text"), hit("header.href").alias("href"),
                     hit("header.small").alias("small"))

    def link(b, t, i):
        has_comma = t.contains(",")
        return F.struct(
            i.alias("pos"), t.alias("text"), F.get(b["href"], i).alias("href"),
            F.get(b["small"], i).alias("small"),
            F.when(has_comma, tx.ustrip(F.substring_index(t, ",", 1))).alias("name"),
            F.when(has_comma, tx.ustrip(F.regexp_extract(t, r"(?s)^[^,]*,(.*)$", 1))).alias("state"),
            F.coalesce(has_comma, F.lit(False)).alias("has_comma"))

    return tx.bound(found, lambda b: F.transform(b["text"], lambda t, i: link(b, t, i)))


def proximity(small: Column) -> Column:
    return F.regexp_extract(small, r"\(([^%]*)%", 1).try_cast("double")


def geography_cols() -> dict[str, Column]:
    links = header_links()
    with_comma = F.filter(links, lambda x: x["has_comma"])
    counties = F.filter(with_comma, lambda x: x["name"].contains("County"))
    last_county = F.element_at(counties, -1)
    county_name = tx.ustrip(F.regexp_extract(last_county["name"], r"(?s)^(.*)County", 1))
    return {
        "state": F.when(F.size(with_comma) > 0, F.element_at(with_comma, -1)["state"]),
        "county": F.when(F.size(counties) > 0, county_name),
        "county_url": F.when(F.size(counties) > 0, last_county["href"]),
    }


def nearest_locations() -> Column:
    links = header_links()
    others = F.filter(links, lambda x: ~F.coalesce(x["name"].contains("County"), F.lit(False)))
    return F.transform(others, lambda x: F.struct(
        x["pos"], x["name"], x["href"].alias("url"), proximity(x["small"]).alias("proximity")))


# --- notable places -------------------------------------------------------------

def notable_groups(as_fields: bool = False) -> Column:
    """Raw ``array<struct<category, order, names>>`` of the notable-places
    paragraphs, before repeated categories are folded."""
    if _cols():
        return F.col("notable_groups")

    def without_last(texts, n):
        return F.slice(texts, 1, F.greatest(F.size(texts) - n, F.lit(0)))

    base = without_last(_or_empty(hit("notable.locations")), 2)
    cats = [F.struct(F.lit("locations").alias("category"), F.lit(-1).alias("order"),
                     base.alias("names"))]
    titles = _or_empty(hit("notable.titles"))

    def texts(i):
        if as_fields:
            return F.get(hit("notable.p"), i)
        return F.try_element_at(F.col("hits"), F.concat(F.lit("notable.p"), i.cast("string")))

    per_p = F.transform(titles, lambda t, i: F.struct(
        tx.place_key(t).alias("category"), i.alias("order"),
        F.filter(without_last(texts(i), 3), lambda x, j: j % 2 == 1).alias("names"),
        t.isNotNull().alias("titled")))
    titled = F.transform(F.filter(per_p, lambda x: x["titled"]),
                         lambda x: F.struct(x["category"], x["order"], x["names"]))
    return F.when(F.col("hits").getItem("notable.locations").isNotNull(),
                  F.concat(F.array(*cats), titled)).otherwise(titled)


def notable_entries() -> Column:
    """``array<struct<category, names>>``; later repeated categories win."""
    kept = tx.bound(notable_groups(), lambda groups: F.filter(groups, lambda x, i: F.size(
        F.filter(groups, lambda y, j: (j > i) & (y["category"] == x["category"]))) == 0))
    cleaned = F.transform(kept, lambda g: F.struct(
        g["category"].alias("category"),
        F.filter(F.transform(g["names"], lambda s: tx.ustrip(F.regexp_replace(s, ",", ""))),
                 lambda s: F.length(s) > 0).alias("names")))
    return cleaned


def nearest_zips() -> Column:
    if _cols():
        return F.col("nearest_zips")
    return F.coalesce(hit("nearest_zips.text"), F.array().cast("array<string>"))


def raw_columns(parsed: DataFrame) -> list[Column]:
    """Every raw value the profile reads, as columns computed once per page."""
    as_fields = isinstance(parsed.schema["hits"].dataType, T.StructType)
    out = []
    for f in ZIP_SINGLE:
        out.append(first_hit(f.name).alias("r_" + f.name))
    for f in ZIP_PAIRS:
        out += [first_hit(f.name + ".local").alias("rl_" + f.name),
                first_hit(f.name + ".state").alias("rs_" + f.name)]
    for f in ZIP_LISTS:
        out += [list_entries(f.name).alias("e_" + f.name),
                list_parts(f.name)["misaligned"].alias("m_" + f.name)]
    out += [header_links().alias("links"), notable_groups(as_fields).alias("notable_groups"),
            nearest_zips().alias("nearest_zips")]
    return out


# --- topic tables -------------------------------------------------------------------

@dataclass(frozen=True)
class Topic:
    """What one topic table holds of each page.

    ``rules`` are the extraction rules it needs.  ``values`` gives its columns by name, or
    ``rows`` an array with one struct per row; ``keys`` tell a page's rows apart.
    """

    rules: tuple[str, ...]
    values: Callable[[], dict[str, Column]] | None = None
    rows: Callable[[], Column] | None = None
    keys: tuple[str, ...] = ()
    with_zip: bool = False

    def page_rows(self) -> Column:
        """All rows of a page as an array of structs."""
        if self.rows:
            return self.rows()
        return F.array(F.struct(*[c.alias(n) for n, c in self.values().items()]))


def _values_of(*names: str) -> Topic:
    return Topic(names, lambda: {n: value(n) for n in names}, with_zip=True)


def _present(rows: list[Column]) -> Column:
    """Those of the row structs whose last field, ``present``, is true, without that field."""
    return F.transform(F.filter(F.array(*rows), lambda x: x["present"]),
                       lambda x: x.dropFields("present"))


def _listed(name: str, key: str, **fields: str) -> Topic:
    """A list block as rows of its category ``key`` and of ``fields`` (column = entry field)."""
    return Topic((name,), keys=(key,), rows=lambda: F.transform(parsed_entries(name), lambda x: F.struct(
        x["key"].alias(key), *[x[source].alias(column) for column, source in fields.items()])))


EDUCATION = ["high_school_higher", "bachelor_higher", "graduate_professional", "unemployed",
             "mean_travel_time_work"]
MARITAL = ["never_married", "now_married", "separated", "widowed", "divorced"]
INCOME_TAX = ["avg_AGI", "salary_wage", "taxable_interest", "ordinary_dividends",
              "net_capital_gain_loss", "profit_loss_business", "retirement_arrangement",
              "itemized_deductions", "charity_contributions", "taxes_paid", "earned_income"]
HOUSEHOLD_PAIRS = ["median_house_condo_value", "household_income", "median_resident_age",
                   "avg_household_size", "family_households", "unmarried_partner_households",
                   "residents_below_poverty", "residents_below_50_poverty",
                   "rooms_houses_condos", "rooms_apts"]
HOUSEHOLD_SINGLE = ["food_stamps_received", "food_stamps_not_received", "had_birth",
                    "had_no_birth", "housing_units", "houses_wo_mortgage",
                    "owner_cost_with_mortgage", "owner_cost_without_mortgage"]
SCHOOL_LEVELS = [("elementary_middle_school", "school_elementary_middle"),
                 ("high_school", "school_high_school"), ("colleges", "school_colleges")]


def _housing() -> dict[str, Column]:
    local, state = pair_value("renters")
    return {"houses_condos": value("houses_condos"), "renter_apts": value("renter_apts"),
            "zipcode_renters": local, "state_renters": state}


def _property_taxes() -> dict[str, Column]:
    lp, sp = pair_value("property_taxes")
    w, wo = compound("housing_w_mort"), compound("housing_wo_mort")
    return {
        "zip_housing_per": lp["percent"], "zip_housing_num": lp["money"].cast("bigint"),
        "state_housing_per": sp["percent"], "state_housing_num": sp["money"].cast("bigint"),
        "housing_w_mort_num": w["money"].cast("bigint"), "housing_w_mort_per": w["percent"],
        "housing_wo_mort_num": wo["money"].cast("bigint"), "housing_wo_mort_per": wo["percent"],
    }


def _income_tax_struct(name: str) -> Column:
    local, state = pair_raw(name)
    signed = ZIP_FIELDS[name].fmt == "signed"
    if signed:
        (lm, ls), (sm, ss) = tx.signed_money(local), tx.signed_money(state)
    else:
        lm, sm = tx.parse_money(local), tx.parse_money(state)
        ls = ss = F.lit(None).cast("string")
    return F.struct(F.lit(name).alias("measure"), lm.alias("zip"), sm.alias("state"),
                    ls.alias("zip_sign"), ss.alias("state_sign"),
                    (local.isNotNull() | state.isNotNull()).alias("present"))


def _households() -> Column:
    rows = []
    for n in HOUSEHOLD_PAIRS:
        (lr, sr), (lv, sv) = pair_raw(n), pair_value(n)
        rows.append(F.struct(F.lit(n).alias("measure"), lv.cast("double").alias("zip"),
                             sv.cast("double").alias("state"),
                             (lr.isNotNull() | sr.isNotNull()).alias("present")))
    for n in HOUSEHOLD_SINGLE:
        rows.append(F.struct(F.lit(n).alias("measure"), value(n).cast("double").alias("zip"),
                             F.lit(None).cast("double").alias("state"),
                             raw(n).isNotNull().alias("present")))
    return _present(rows)


def _notable_places() -> Column:
    return F.flatten(F.transform(notable_entries(), lambda g: F.transform(
        g["names"], lambda name, i: F.struct(g["category"].alias("category"), i.alias("pos"), name.alias("name")))))


def _schools() -> Column:
    rows = []
    for level, prefix in SCHOOL_LEVELS:
        num_raw = raw(prefix + "_number")
        lr, sr = pair_raw(prefix + "_pct")
        lv, sv = pair_value(prefix + "_pct")
        rows.append(F.struct(F.lit(level).alias("level"), value(prefix + "_number").alias("number"),
                             lv.alias("zip_percent"), sv.alias("state_percent"),
                             (num_raw.isNotNull() | lr.isNotNull() | sr.isNotNull()).alias("present")))
    return _present(rows)


TOPICS: dict[str, Topic] = {
    "geography": Topic(("header",), lambda: geography_cols(), with_zip=True),
    "nearest_locations": Topic(("header",), rows=lambda: nearest_locations(), keys=("pos",)),
    "neighbors": Topic(("nearest_zips",), keys=("pos",), with_zip=True, rows=lambda: F.transform(
        nearest_zips(), lambda x, i: F.struct(i.alias("pos"), x.alias("neighbor")))),
    "cost_of_living": _values_of("cost_of_living"),
    "population": Topic(("population_2016", "population_2010", "population_2000"), with_zip=True,
                        values=lambda: {f"y{y}": value(f"population_{y}") for y in (2016, 2010, 2000)}),
    "population_by_sex": _values_of("males", "females"),
    "education": _values_of(*EDUCATION),
    "marital_status": _values_of(*MARITAL),
    "density": _values_of("land_area", "water_area", "population_density"),
    "housing": Topic(("houses_condos", "renter_apts", "renters"), _housing, with_zip=True),
    "mean_prices": _listed("mean_price", "dwelling", zip="value", state="state"),
    "races": _listed("races", "race", count="value"),
    "property_taxes": Topic(("property_taxes", "housing_w_mort", "housing_wo_mort"), _property_taxes,
                            with_zip=True),
    "income_taxes": Topic(tuple(INCOME_TAX), keys=("measure",),
                          rows=lambda: _present([_income_tax_struct(n) for n in INCOME_TAX])),
    "households": Topic((*HOUSEHOLD_PAIRS, *HOUSEHOLD_SINGLE), rows=_households, keys=("measure",)),
    "income_distribution": _listed("income", "bracket", households="value"),
    "transportation": _listed("transportation", "means", number="value", percent="percent"),
    "travel_time": _listed("travel_time", "bracket", commuters="value"),
    "unemployment": _values_of("unemployment"),
    "working_in_county": _values_of("residents_working_in_county"),
    "notable_locations": Topic(("notable",), rows=_notable_places, keys=("category", "pos")),
    "occupation_earnings": _listed("occupation", "occupation", earnings="value"),
    "accidents": _listed("accidents", "statistic", count="value"),
    "school_enrollment": Topic(tuple(p + s for _, p in SCHOOL_LEVELS for s in ("_number", "_pct")),
                               rows=_schools, keys=("level",)),
    "heating_fuel": _listed("heating_fuel", "fuel", percent="value"),
}


def topic_table(pages: DataFrame, name: str, label_year: dict | None = None) -> DataFrame:
    """The table of one topic: page_id, zip_code for some topics, and the topic's columns."""
    topic = TOPICS[name]
    keys = ["zip_code"] if topic.with_zip else []
    if topic.rows:
        found = page_values(pages, topic.rules, [*keys, topic.rows().alias("_rows")], label_year=label_year)
        return found.select("page_id", *keys, F.inline("_rows"))
    return page_values(pages, topic.rules, [*keys, *[c.alias(n) for n, c in topic.values().items()]],
                       label_year=label_year)


def page_topics(pages: DataFrame) -> DataFrame:
    """All topics of each distinct usable page: page_id, zip_code and, named after each topic,
    an array of its rows.  One parse serves all."""
    parsed = parse_pages(pages, zip_rules(), as_fields=True)
    raws = parsed.select("page_id", tx.url_segment(F.col("url")).alias("zip_code"), *raw_columns(parsed))
    with from_columns():
        found = raws.select("page_id", "zip_code", *[t.page_rows().alias(n) for n, t in TOPICS.items()])
    return found.dropDuplicates(["page_id"])


def zip_geography(pages: DataFrame) -> DataFrame:
    """State, county name and county URL from the page's header links."""
    return topic_table(pages, "geography")


def zip_nearest_locations(pages: DataFrame) -> DataFrame:
    """Nearby places in the page header with their proximity percent."""
    return topic_table(pages, "nearest_locations")


def zip_neighbors(pages: DataFrame) -> DataFrame:
    """Ordered edges from each page's ZIP to the ZIP codes it lists as nearest."""
    return topic_table(pages, "neighbors")


def zip_cost_of_living(pages: DataFrame, label_year: dict | None = None) -> DataFrame:
    """Cost-of-living index (the label year is a parameter)."""
    return topic_table(pages, "cost_of_living", label_year)


def zip_population(pages: DataFrame) -> DataFrame:
    """Population counts in 2016, 2010 and 2000."""
    return topic_table(pages, "population")


def zip_population_by_sex(pages: DataFrame) -> DataFrame:
    """Male and female head counts."""
    return topic_table(pages, "population_by_sex")


def zip_education(pages: DataFrame) -> DataFrame:
    """Education, unemployment and commute figures for residents aged 25 and over."""
    return topic_table(pages, "education")


def zip_marital_status(pages: DataFrame) -> DataFrame:
    """Marital-status shares for residents aged 15 and over."""
    return topic_table(pages, "marital_status")


def zip_density(pages: DataFrame) -> DataFrame:
    """Land area, water area and population density."""
    return topic_table(pages, "density")


def zip_housing(pages: DataFrame) -> DataFrame:
    """Houses, rented apartments and renter share, locally and statewide."""
    return topic_table(pages, "housing")


def zip_unemployment(pages: DataFrame) -> DataFrame:
    """Unemployment percent."""
    return topic_table(pages, "unemployment")


def zip_working_in_county(pages: DataFrame) -> DataFrame:
    """Share of residents who live and work in the same county."""
    return topic_table(pages, "working_in_county")


def zip_property_taxes(pages: DataFrame) -> DataFrame:
    """Real-estate tax rates and amounts, local, state and by mortgage status."""
    return topic_table(pages, "property_taxes")


def zip_income_taxes(pages: DataFrame) -> DataFrame:
    """Eleven tax-return measures, local and state, with signs where they can be negative."""
    return topic_table(pages, "income_taxes")


def zip_households(pages: DataFrame) -> DataFrame:
    """Household comparisons (local and state) and single household figures, long form."""
    return topic_table(pages, "households")


def zip_mean_prices(pages: DataFrame) -> DataFrame:
    """Local and state mean price per dwelling type."""
    return topic_table(pages, "mean_prices")


def zip_races(pages: DataFrame) -> DataFrame:
    """Head count per race."""
    return topic_table(pages, "races")


def zip_income_distribution(pages: DataFrame) -> DataFrame:
    """Households per income bracket."""
    return topic_table(pages, "income_distribution")


def zip_transportation(pages: DataFrame) -> DataFrame:
    """Commuters per means of transport, count and percent."""
    return topic_table(pages, "transportation")


def zip_travel_time(pages: DataFrame) -> DataFrame:
    """Commuters per commute-time bracket."""
    return topic_table(pages, "travel_time")


def zip_occupation_earnings(pages: DataFrame) -> DataFrame:
    """Median earnings per occupation."""
    return topic_table(pages, "occupation_earnings")


def zip_accidents(pages: DataFrame) -> DataFrame:
    """Fatal-accident statistics."""
    return topic_table(pages, "accidents")


def zip_heating_fuel(pages: DataFrame) -> DataFrame:
    """Share of houses per heating fuel."""
    return topic_table(pages, "heating_fuel")


def zip_notable_locations(pages: DataFrame) -> DataFrame:
    """Notable places by category, in page order."""
    return topic_table(pages, "notable_locations")


def zip_school_enrollment(pages: DataFrame) -> DataFrame:
    """Private-school enrolment at three levels: count and local and state percent."""
    return topic_table(pages, "school_enrollment")


# --- the full profile --------------------------------------------------------------

def _zs(local: Column, state: Column) -> Column:
    return F.struct(local.alias("zip"), state.alias("state"))


#: Top-level fields of a profile that hold scalars; the others are lists and maps.
PARTS_WITH_SCALARS = {"state", "county", "cost_of_living", "population_info", "density_info", "housing_info", "taxes",
                      "household_info", "unemployment", "residents_working_in_county", "school_enrollment"}


def profile_struct(parts: Collection[str] | None = None) -> Column:
    """The nested ZIP profile of one page (fields NULL when absent), or only
    its top-level fields named in ``parts``."""
    geo = geography_cols()

    def pv(n):
        return _zs(*pair_value(n))

    lp, sp = pair_value("property_taxes")
    w, wo = compound("housing_w_mort"), compound("housing_wo_mort")
    extra = {}
    for n in INCOME_TAX:
        s = _income_tax_struct(n)
        if ZIP_FIELDS[n].fmt == "signed":
            extra[n] = F.struct(s["zip"].alias("zip"), s["state"].alias("state"),
                                F.array(s["zip_sign"], s["state_sign"]).alias("indicator"))
        else:
            extra[n] = F.struct(s["zip"].alias("zip"), s["state"].alias("state"))
    schools = {}
    for level, prefix in SCHOOL_LEVELS:
        schools[level] = F.struct(value(prefix + "_number").alias("number"),
                                  pv(prefix + "_pct").alias("percent"))
    notable = notable_entries()
    fields = {
        "state": geo["state"],
        "county": F.struct(geo["county"].alias("name"), geo["county_url"].alias("url")),
        "nearest_locations": nearest_locations(),
        "nearest_zips": nearest_zips(),
        "cost_of_living": value("cost_of_living"),
        "population_info": F.struct(
            F.struct(value("population_2016").alias("y2016"), value("population_2010").alias("y2010"),
                     value("population_2000").alias("y2000")).alias("total"),
            value("males").alias("males"), value("females").alias("females"),
            F.struct(*[value(n).alias(n) for n in EDUCATION]).alias("age_25_and_over"),
            F.struct(*[value(n).alias(n) for n in MARITAL]).alias("age_15_and_over"),
        ),
        "density_info": F.struct(*[value(n).alias(n) for n in ("land_area", "water_area", "population_density")]),
        "housing_info": F.struct(
            F.struct(value("houses_condos").alias("houses_condos"),
                     value("renter_apts").alias("renter_apts"),
                     pair_value("renters")[0].alias("zipcode_renters"),
                     pair_value("renters")[1].alias("state_renters")).alias("detail"),
            entries_map("mean_price", lambda x: F.struct(x["value"].alias("zip"),
                                                         x["state"].alias("state"))
                        ).alias("mean_price"),
        ),
        "races": entries_map("races"),
        "taxes": F.struct(
            F.struct(lp["money"].cast("bigint").alias("zip_housing_num"),
                     sp["money"].cast("bigint").alias("state_housing_num"),
                     w["money"].cast("bigint").alias("housing_w_mort_num"),
                     wo["money"].cast("bigint").alias("housing_wo_mort_num"),
                     lp["percent"].alias("zip_housing_per"), sp["percent"].alias("state_housing_per"),
                     w["percent"].alias("housing_w_mort_per"),
                     wo["percent"].alias("housing_wo_mort_per")).alias("paid"),
            F.struct(*[c.alias(n) for n, c in extra.items()]).alias("extra"),
        ),
        "household_info": F.struct(
            F.struct(
                *[pv(n).alias(n) for n in ("avg_household_size", "median_resident_age",
                                           "family_households", "unmarried_partner_households",
                                           "residents_below_poverty", "residents_below_50_poverty",
                                           "rooms_houses_condos", "rooms_apts",
                                           "median_house_condo_value", "household_income")],
                F.struct(value("food_stamps_received").alias("received"),
                         value("food_stamps_not_received").alias("not_received")
                         ).alias("household_food_stamps"),
                F.struct(value("owner_cost_with_mortgage").alias("with_mortgage"),
                         value("owner_cost_without_mortgage").alias("without_mortgage")
                         ).alias("median_monthly_owner_cost"),
                F.struct(value("had_birth").alias("had"), value("had_no_birth").alias("had_not")
                         ).alias("woman_birth"),
                value("housing_units").alias("housing_units"),
                value("houses_wo_mortgage").alias("houses_wo_mortgage"),
            ).alias("detail"),
            entries_map("income").alias("income"),
        ),
        "transportation": entries_map("transportation", lambda x: F.struct(
            x["value"].alias("number"), x["percent"].alias("percent"))),
        "travel_time": entries_map("travel_time"),
        "unemployment": value("unemployment"),
        "residents_working_in_county": value("residents_working_in_county"),
        "notable_locations": F.map_from_entries(F.transform(notable, lambda g: F.struct(g["category"], g["names"]))),
        "occupation": entries_map("occupation"),
        "accidents": entries_map("accidents"),
        "school_enrollment": F.struct(*[c.alias(k) for k, c in schools.items()]),
        "heating_fuel": entries_map("heating_fuel"),
    }
    return F.struct(*[c.alias(n) for n, c in fields.items() if parts is None or n in parts])


# --- validation ---------------------------------------------------------------------

def _err(cond: Column, field: str, reason: str, raw_text: Column | None = None) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason"),
                                 (raw_text if raw_text is not None
                                  else F.lit(None).cast("string")).alias("raw")))


def _single_errors(f) -> list[Column]:
    r = raw(f.name)
    if f.fmt in ("money-percent", "percent-money"):
        parts = tx.compound_parts(f.fmt, r)
        bad = F.lit(False)
        for c in parts.values():
            bad = bad | c.isNull()
    else:
        bad = tx.parse(f.fmt, r).isNull()
    out = [_err(r.isNotNull() & bad, f.name, "malformed", r)]
    if f.required:
        out.append(_err(r.isNull(), f.name, "missing"))
    return out


def _pair_errors(f) -> list[Column]:
    out = []
    local, state = pair_raw(f.name)
    for r in (local, state):
        if f.fmt == "signed":
            bad = tx.signed_money(r)[0].isNull()
        elif f.fmt == "percent-money":
            parts = tx.compound_parts(f.fmt, r)
            bad = parts["percent"].isNull() | parts["money"].isNull()
        else:
            bad = tx.parse(f.fmt, r).isNull()
        out.append(_err(r.isNotNull() & bad, f.name, "malformed", r))
        if f.required:
            out.append(_err(r.isNull(), f.name, "missing"))
    return out


def _list_errors(f) -> list[Column]:
    ents = list_entries(f.name)
    checks = [("raw", f.fmt)]
    if f.shape == "TITLED":
        checks.append(("state_raw", f.fmt))
    if f.shape == "LI_DUAL":
        checks.append(("percent_raw", "percent"))
    out = [_err(misaligned(f.name), f.name, "misaligned")]
    for col, fmt in checks:
        # An absent state value is no malformed one; the block counts as misaligned.
        given = (lambda x: x[col].isNotNull()) if col == "state_raw" else (lambda x: F.lit(True))
        bad = F.filter(ents, lambda x: given(x) & tx.parse(fmt, x[col]).isNull())
        out.append(_err(F.size(bad) > 0, f.name, "malformed", F.get(bad, 0)[col]))
    return out


def _header_errors() -> list[Column]:
    links = header_links()
    no_comma = F.filter(links, lambda x: ~x["has_comma"])
    bad_prox = F.filter(links, lambda x: x["small"].isNotNull() & proximity(x["small"]).isNull()
                        & ~F.coalesce(x["name"].contains("County"), F.lit(True)))
    return [_err(F.size(no_comma) > 0, "header", "malformed", F.get(no_comma, 0)["text"]),
            _err(F.size(bad_prox) > 0, "nearest_locations", "malformed",
                 F.get(bad_prox, 0)["small"])]


def error_candidates() -> Column:
    """Every check of a page: its error, or NULL when it passes.

    No array function is applied here, as Spark compiles none of what it works on."""
    cands = []
    for f in ZIP_SINGLE:
        cands += _single_errors(f)
    for f in ZIP_PAIRS:
        cands += _pair_errors(f)
    for f in ZIP_LISTS:
        cands += _list_errors(f)
    cands += _header_errors()
    return F.array(*cands)


def finish_errors(checks: Column) -> Column:
    """One error per field and reason (the first raw text is reported); a
    page without a body has the single error ``html missing``."""
    errs = tx.bound(F.array_compact(checks), lambda found: F.filter(found, lambda x, i: F.size(F.filter(
        found, lambda y, j: (j < i) & (y["field"] == x["field"]) & (y["reason"] == x["reason"]))) == 0))
    return F.when(~F.col("has_html"), F.array(F.struct(
        F.lit("html").alias("field"), F.lit("missing").alias("reason"),
        F.lit(None).cast("string").alias("raw")))).otherwise(errs)


def validation_errors() -> Column:
    """``array<struct<field, reason, raw>>``: why a page cannot give a profile."""
    return finish_errors(error_candidates())


def once_per_row(value: Column) -> Column:
    """``value`` as a column that later filters read and don't compute anew.

    Spark moves a filter below the projections before it and copies their expressions
    into it, each as often as it is referred to.  It doesn't move one below a generator."""
    return F.explode(F.array(value))


def profiled_pages(pages: DataFrame, only_usable: bool = True, distinct: bool = True,
                   extra: Sequence[Column] = (), values: Sequence[Column | str] = ("profile",),
                   parts: Collection[str] | None = None) -> DataFrame:
    """Parsed pages with ``errors`` and nested ``profile``; the input of
    profile, reject and load jobs.

    Without ``distinct``, copies of a record stay, and no shuffle is needed: for
    jobs that keep one page per place, or drop copies after picking few columns.
    ``extra`` columns over ``hits`` are kept beside the profile.  ``values`` are
    columns over the profile to return in its place, so that later steps carry no more.
    ``parts`` names the top-level fields that the profile is built with (default: all).

    Built in three projections (raw values, then checks and profile, then
    folded errors) so that array functions refer to computed columns."""
    meta = ["page_id", "url", "zip_code", "fetched_at", "archived_at", "http_status"]
    parsed = parse_pages(pages, zip_rules(), only_usable, as_fields=True)
    if distinct and "hits" not in pages.columns:
        parsed = parsed.dropDuplicates(["page_id"])
    h = parsed.withColumn("zip_code", tx.url_segment(F.col("url")))
    raws = h.select(*meta, "has_html", *extra, *raw_columns(h))
    kept = raws.columns[len(meta) + 1:len(meta) + 1 + len(extra)]
    with from_columns():
        checked = raws.select(*meta, "has_html", *kept, error_candidates().alias("_errors"),
                              profile_struct(parts).alias("profile"))
    found = checked.select(*meta, *kept, "has_html", "_errors", *values)
    names = found.columns[len(meta) + len(kept) + 2:]
    return found.select(*meta, *kept, once_per_row(finish_errors(F.col("_errors"))).alias("errors"), *names)


def split_valid_pages(profiled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good pages, one row per rejected page, field and reason)."""
    good = profiled.where(F.size("errors") == 0)
    rejected = (profiled.where(F.size("errors") > 0)
                .select("page_id", "url", F.inline("errors")))
    return good, rejected


def page_rejects(pages: DataFrame) -> DataFrame:
    """Every ZIP page failing validation, with each failing field and reason."""
    prof = profiled_pages(pages, only_usable=False, distinct=False)
    failed = prof.where(F.size("errors") > 0).select("page_id", "url", "errors").dropDuplicates(["page_id"])
    return failed.select("page_id", "url", F.inline("errors"))


def flatten_scalars(df: DataFrame, col: str, prefix: str = "", lists: bool = False) -> list[Column]:
    """Leaf scalar fields of a nested struct column, named with ``_`` joins.

    With ``lists``, list and map fields follow too, as JSON text; a map's
    entries are sorted by key, so equal maps have equal texts."""
    def walk(dtype, path, name):
        out = []
        for f in dtype.fields:
            p, n = f"{path}.`{f.name}`", f"{name}_{f.name}" if name else f.name
            if isinstance(f.dataType, T.StructType):
                out += walk(f.dataType, p, n)
            elif not isinstance(f.dataType, (T.ArrayType, T.MapType)):
                out.append(F.col(p).alias(prefix + n))
            elif lists:
                is_map = isinstance(f.dataType, T.MapType)
                items = F.array_sort(F.map_entries(F.col(p))) if is_map else F.col(p)
                out.append(F.to_json(items).alias(prefix + n))
        return out

    return walk(df.schema[col].dataType, f"`{col}`", "")


def zip_profiles(pages: DataFrame) -> DataFrame:
    """One validated profile per usable page, flattened to its scalar fields."""
    good, _ = split_valid_pages(profiled_pages(pages, distinct=False, parts=PARTS_WITH_SCALARS))
    flat = good.select("page_id", "zip_code", "fetched_at", *flatten_scalars(good, "profile"))
    return flat.dropDuplicates(["page_id"])
