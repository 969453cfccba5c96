"""Household comparisons and single values against plain Python over the
same reader output, on every usable page."""

import os
import re

import pyarrow.parquet as pq

from geoprofile.functions.pagetree import read_page
from geoprofile.plans import zips
from geoprofile.plans.rules import ZIP_FIELDS
from geoprofile.sources.tables import read_table


def value(fmt, s):
    if s is None:
        return None
    s = s.strip()
    pats = {
        "money": r"\$?\s*([0-9][0-9,]*)",
        "count": r"([0-9][0-9,]*)",
        "count-note": r"([0-9][0-9,]*)\s*(?:\(.*)?",
        "percent": r"(?::\s*)?(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*%?",
        "number": r"(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))",
        "unit": r"([0-9][0-9,]*(?:\.[0-9]+)?)(?:\s*(?:sq|people|years|minutes).*)?",
    }
    m = re.fullmatch(pats[fmt], s, re.S)
    return float(m.group(1).replace(",", "")) if m else None


def expected(html):
    names = zips.HOUSEHOLD_PAIRS + zips.HOUSEHOLD_SINGLE
    h = read_page(html, [ZIP_FIELDS[n].rule() for n in names])
    out = {}
    for n in zips.HOUSEHOLD_PAIRS:
        local = (h.get(n + ".local") or [None])[0]
        state = (h.get(n + ".state") or [None])[0]
        if local is not None or state is not None:
            fmt = ZIP_FIELDS[n].fmt
            out[n] = (value(fmt, local), value(fmt, state))
    for n in zips.HOUSEHOLD_SINGLE:
        raw = (h.get(n) or [None])[0]
        if raw is not None:
            out[n] = (value(ZIP_FIELDS[n].fmt, raw), None)
    return out


def test_households_match_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "zip_pages.parquet"),
                          columns=["page_id", "http_status", "html"]).to_pylist()
    want = {r["page_id"]: expected(r["html"]) for r in table
            if r["http_status"] == 200 and r["html"]}
    got = {pid: {} for pid in want}
    for r in zips.zip_households(read_table(spark, sf001, "zip_pages")).collect():
        got[r.page_id][r.measure] = (r.zip, r.state)
    assert got == want
