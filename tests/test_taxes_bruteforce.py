"""Income-tax measures (money and signed money, local and state) against
plain Python over the same reader output, on every usable page."""

import os
import re

import pyarrow.parquet as pq

from geoprofile.functions.pagetree import read_page
from geoprofile.plans import zips
from geoprofile.plans.rules import ZIP_FIELDS
from geoprofile.sources.tables import read_table

MEASURES = zips.INCOME_TAX


def _money(s):
    m = re.fullmatch(r"\$?\s*([0-9][0-9,]*)", (s or "").strip())
    return int(m.group(1).replace(",", "")) if m else None


def _signed(s):
    if s is None:
        return None, None
    s = s.strip()
    if "$" not in s:
        return None, None
    sign, amount = s.split("$", 1)[0].strip(), s.rsplit("$", 1)[1]
    return _money(amount), sign


def expected(html):
    h = read_page(html, [ZIP_FIELDS[m].rule() for m in MEASURES])
    out = {}
    for m in MEASURES:
        local = (h.get(m + ".local") or [None])[0]
        state = (h.get(m + ".state") or [None])[0]
        if local is None and state is None:
            continue
        if ZIP_FIELDS[m].fmt == "signed":
            (lz, ls), (sz, ss) = _signed(local), _signed(state)
            out[m] = (lz, sz, ls, ss)
        else:
            out[m] = (_money(local), _money(state), None, None)
    return out


def test_income_taxes_match_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "zip_pages.parquet"),
                          columns=["page_id", "http_status", "html"]).to_pylist()
    want = {r["page_id"]: expected(r["html"]) for r in table
            if r["http_status"] == 200 and r["html"]}
    got = {pid: {} for pid in want}
    for r in zips.zip_income_taxes(read_table(spark, sf001, "zip_pages")).collect():
        got[r.page_id][r.measure] = (r.zip, r.state, r.zip_sign, r.state_sign)
    assert got == want
