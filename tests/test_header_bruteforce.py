"""Header-link geography and nearby places against plain Python over the
same reader output, on every usable page."""

import os
import re

import pyarrow.parquet as pq

from geoprofile.functions.pagetree import read_page
from geoprofile.plans import zips
from geoprofile.plans.rules import zip_rules
from geoprofile.sources.tables import read_table


def expected(html):
    h = read_page(html, zip_rules(["header"]))
    texts, hrefs, smalls = h.get("header.text", []), h.get("header.href", []), h.get("header.small", [])
    links = []
    for i, t in enumerate(texts):
        if "," in t:
            name, state = t.split(",", 1)
            links.append((i, name.strip(), state.strip(), hrefs[i], smalls[i]))
        else:
            links.append((i, None, None, hrefs[i], smalls[i]))
    with_comma = [x for x in links if x[1] is not None]
    counties = [x for x in with_comma if "County" in x[1]]
    state = with_comma[-1][2] if with_comma else None
    county = counties[-1][1].rsplit("County", 1)[0].strip() if counties else None
    county_url = counties[-1][3] if counties else None
    near = []
    for i, name, _, href, small in links:
        if name is not None and "County" in name:
            continue
        prox = None
        if small is not None:
            m = re.search(r"\(([^%]*)%", small)
            try:
                prox = float(m.group(1)) if m else None
            except ValueError:
                prox = None
        near.append((i, name, href, prox))
    return (state, county, county_url), near


def test_header_links_match_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "zip_pages.parquet"),
                          columns=["page_id", "http_status", "html"]).to_pylist()
    want = {r["page_id"]: expected(r["html"]) for r in table
            if r["http_status"] == 200 and r["html"]}
    pages = read_table(spark, sf001, "zip_pages")
    geo = {r.page_id: (r.state, r.county, r.county_url)
           for r in zips.zip_geography(pages).collect()}
    near = {}
    for r in zips.zip_nearest_locations(pages).collect():
        near.setdefault(r.page_id, []).append((r.pos, r.name, r.url, r.proximity))
    assert set(geo) == set(want)
    for pid, (g, n) in want.items():
        assert geo[pid] == g, pid
        assert sorted(near.get(pid, [])) == n, pid
