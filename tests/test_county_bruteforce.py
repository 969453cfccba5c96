"""County topic values against plain-Python parsing of the same section
text nodes, on every usable county page of the archive tables."""

import os
import re

import pyarrow.parquet as pq

from geoprofile.functions.pagetree import read_page
from geoprofile.plans import counties
from geoprofile.plans.rules import county_rules
from geoprofile.sources.tables import read_table


def _num(s):
    m = re.fullmatch(r"([0-9][0-9,]*(?:\.[0-9]+)?)(?:\s*(?:sq|people|years|minutes).*)?",
                     (s or "").strip(), re.S)
    return float(m.group(1).replace(",", "")) if m else None


def _count(s):
    s = (s or "").strip()
    return int(s.replace(",", "")) if re.fullmatch(r"[0-9][0-9,]*", s) else None


def _paren_pct(s):
    m = re.fullmatch(r"\(\s*([0-9]+(?:\.[0-9]+)?)\s*%\s*\)", (s or "").strip())
    return float(m.group(1)) if m else None


def _get(h, key, i):
    vals = h.get(key, [])
    return vals[i] if -len(vals) <= i < len(vals) else None


def test_county_topics_match_python(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    table = pq.read_table(os.path.join(base, "county_pages.parquet"),
                          columns=["page_id", "http_status", "html"]).to_pylist()
    want = {}
    for r in table:
        if r["http_status"] != 200 or not r["html"]:
            continue
        h = read_page(r["html"], county_rules())
        want[r["page_id"]] = (
            _num(_get(h, "sec.population-density.p", 0)),
            _num(_get(h, "sec.population-density.p", 2)),
            _num(_get(h, "sec.median-age.div/table/tr[1]/td[2]", 0)),
            _count(_get(h, "sec.population-by-sex.div/table/tr[2]/td[1]", 0)),
            _paren_pct(_get(h, "sec.population-by-sex.div/table/tr[2]/td[2]", 0)),
            _count(_get(h, "sec.housing.text", 2)),
        )
    pages = read_table(spark, base, "county_pages")
    got = {}
    for r in counties.county_density(pages).collect():
        got.setdefault(r.page_id, {})["d"] = (r.land_area_sq_mi, r.population_density)
    for r in counties.county_median_age(pages).collect():
        got[r.page_id]["a"] = r.county_median_age
    for r in counties.county_population_by_sex(pages).collect():
        got[r.page_id]["s"] = (r.females_num, r.females_per)
    for r in counties.county_housing(pages).collect():
        got[r.page_id]["h"] = r.free_clear
    assert set(got) == set(want)
    for pid, g in got.items():
        assert (*g["d"], g["a"], *g["s"], g["h"]) == want[pid], pid
