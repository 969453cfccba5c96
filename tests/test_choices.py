"""Crime-matched ZIPs and the shortlist against plain Python, on made-up figures."""

import random
import statistics

import numpy as np
import pytest

from geoprofile.plans import matching, shortlist


def _places(n, crowded):
    """Most ZIPs lie in one state, and many of them share their figures."""
    r = random.Random(n)
    rows = []
    for i in range(n):
        state = "AZ" if r.random() < 0.7 else r.choice(["NM", "UT", "NV"])
        alike = [90.0, 50_000.0, 38.0, 2.5, 10.0] if r.random() < crowded else [
            r.gauss(90, 9), r.gauss(50_000, 9_000), r.gauss(38, 5), r.choice([2.0, 2.5, 3.0]), 10.0]
        rows.append((f"{i:05d}", state, r.choice([None, 90.0, *[round(r.uniform(50, 300), 1)] * 3]),
                     float(r.randint(90_000, 900_000)), *alike))
    return [*rows, ("90001", "CO", 5.0, 1.0, 90.0, 50_000.0, 38.0, 2.5, 10.0)]


def test_crowded_cells_are_split(spark):
    r = random.Random(3)
    rows = [("AZ", [0.0, float(r.randrange(40)), 1.0 if r.random() < 0.95 else 0.0, r.random(), 5.0]) for _ in range(900)]
    cells = matching.in_cells(spark.createDataFrame(rows, "state string, point array<double>"), 16).groupBy("cell").count().collect()
    assert sum(c["count"] for c in cells) == 900 and max(c["count"] for c in cells) <= 16


FEATURES = "zip_code string, state string, population_2016 long, household_income long, cost_of_living double, crime_index double"


def _beats(a, b):
    a, b = ((r[2], r[3], -r[4], -r[5]) for r in (a, b))
    return a != b and all(x >= y for x, y in zip(a, b))


@pytest.mark.parametrize("block", [7, 4096])
def test_shortlist_matches_all_pairs(spark, block):
    r = random.Random(6)
    rows = [(f"{i:05d}", "AZ", r.randrange(30), r.randrange(30), float(r.randrange(12)), r.choice([0.0, 5.5, 80.0]))
            for i in range(500)]
    # These trade residents against income, so none beats another.
    rows += [(f"1{i:04d}", None, 40 + i, 90 - i, 3.0, 1.0) for i in range(40)]
    rows += [("20000", "NM", 40, 90, 3.0, 1.0), ("20001", "NM", None, 999, 0.0, 0.0)]
    whole = [row for row in rows if row[2] is not None]
    want = {a[0]: (*a[1:], sum(_beats(a, b) for b in whole)) for a in whole if not any(_beats(b, a) for b in whole)}
    found = shortlist.location_shortlist(spark.createDataFrame(rows, FEATURES).repartition(5), block=block).collect()
    assert len(found) == len(want) > 40
    assert {row.zip_code: tuple(row)[1:] for row in found} == want
