"""ZIP list blocks (pairing by position, key styles, last repeat wins)
against plain Python over the same reader output, on every usable page."""

import os
import re

import pyarrow.parquet as pq

from geoprofile.functions.pagetree import read_page
from geoprofile.plans import zips
from geoprofile.plans.rules import zip_rules
from geoprofile.sources.tables import read_table


def _count(s):
    s = (s or "").strip()
    return int(s.replace(",", "")) if re.fullmatch(r"[0-9][0-9,]*", s) else None


def _money(s):
    m = re.fullmatch(r"\$?\s*([0-9][0-9,]*)", (s or "").strip())
    return int(m.group(1).replace(",", "")) if m else None


def _race(label):
    cut = label.rsplit(" population", 1)[0] if " population" in label else label
    return cut.lower().replace(" ", "_")


def _price(label):
    return re.sub(r"[,.:]", "", label.lower().replace(" ", "_"))


def _plain(label):
    return label.strip().lower().replace(" ", "_")


def expected(html):
    h = read_page(html, zip_rules(["races", "transportation", "mean_price"]))
    out = {"races": {}, "transportation": {}, "mean_price": {}}
    labels, values = h.get("races.label", []), h.get("races.value", [])
    if len(values) >= len(labels):
        for lab, val in zip(labels, values):
            out["races"][_race(lab)] = _count(val)
    labels, values = h.get("transportation.label", []), h.get("transportation.value", [])
    pcts = h.get("transportation.percent", [])
    if len(values) >= len(labels) and len(pcts) >= len(labels):
        for lab, val in zip(labels, values):
            out["transportation"][_plain(lab)] = _count(val)
    titles, local = h.get("mean_price.label", []), h.get("mean_price.local", [])
    state = h.get("mean_price.state", [])
    # A price stays when the page lacks the state's.
    for i, (lab, val) in enumerate(zip(titles, local)):
        out["mean_price"][_price(lab)] = (_money(val), _money(state[i]) if i < len(state) else None)
    return out


def test_list_blocks_match_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "zip_pages.parquet"),
                          columns=["page_id", "http_status", "html"]).to_pylist()
    want = {r["page_id"]: expected(r["html"]) for r in table
            if r["http_status"] == 200 and r["html"]}
    pages = read_table(spark, sf001, "zip_pages")
    got = {pid: {"races": {}, "transportation": {}, "mean_price": {}} for pid in want}
    for r in zips.zip_races(pages).collect():
        got[r.page_id]["races"][r.race] = r["count"]
    for r in zips.zip_transportation(pages).collect():
        got[r.page_id]["transportation"][r.means] = r.number
    for r in zips.zip_mean_prices(pages).collect():
        got[r.page_id]["mean_price"][r.dwelling] = (r.zip, r.state)
    assert got == want
