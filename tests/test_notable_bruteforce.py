"""Notable places by category against plain Python over the same reader
output, on every usable page."""

import os

import pyarrow.parquet as pq

from geoprofile.functions.pagetree import read_page
from geoprofile.plans import zips
from geoprofile.plans.rules import zip_rules
from geoprofile.sources.tables import read_table


def _place_key(title):
    s = title.replace(":", "").strip().lower()
    if "(" in s:
        s = s.rsplit("(", 1)[0][:-1]
    if "in zip code" in s:
        s = s.rsplit("in zip code", 1)[0][:-1]
    return s.replace(" ", "_")


def _clean(names):
    out = [n.replace(",", "").strip() for n in names]
    return [n for n in out if n]


def expected(html):
    h = read_page(html, zip_rules(["notable"]))
    groups = []
    if "notable.locations" in h:
        direct = h["notable.locations"]
        groups.append(("locations", direct[:max(len(direct) - 2, 0)]))
    for i, title in enumerate(h.get("notable.titles", [])):
        if title is None:
            continue
        texts = h.get(f"notable.p{i}", [])
        groups.append((_place_key(title),
                       [t for j, t in enumerate(texts) if j % 2 == 1 and j < len(texts) - 3]))
    folded = {}
    for cat, names in groups:
        folded[cat] = _clean(names)
    return {(cat, pos, name) for cat, names in folded.items() for pos, name in enumerate(names)}


def test_notable_places_match_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "zip_pages.parquet"),
                          columns=["page_id", "http_status", "html"]).to_pylist()
    want = {r["page_id"]: expected(r["html"]) for r in table
            if r["http_status"] == 200 and r["html"]}
    got = {pid: set() for pid in want}
    for r in zips.zip_notable_locations(read_table(spark, sf001, "zip_pages")).collect():
        got[r.page_id].add((r.category, r.pos, r.name))
    assert got == want
