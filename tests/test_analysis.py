"""Analysis jobs checked against brute-force versions computed in Python
over the same rows, or on small made-up inputs with a known answer."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geoprofile.plans import loads, model, seeds
from geoprofile.sources.tables import read_table


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    groups = {}
    for v, c in comp.items():
        groups.setdefault(c, []).append(v)
    return {v: (min(groups[c]), len(groups[c])) for v, c in comp.items()}


def test_number_within_splits_a_hot_group(spark):
    rows = [("hot", f"{i:05d}") for i in range(500)] + [("cold", f"{i:05d}") for i in range(7)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = seeds.number_within(df, "g", ["k"], F.substring("k", 1, 3), "n").collect()
    assert sorted((r.g, r.k, r.n) for r in got) == sorted(
        [("hot", f"{i:05d}", i + 1) for i in range(500)] + [("cold", f"{i:05d}", i + 1)
                                                           for i in range(7)])


def test_model_recovers_a_linear_rule(spark):
    # Made-up rows: label = 3*a - 2*b + 5 for the training half; held-out rows have no label.
    rows = [(i, float(i % 17), float(i % 5), 3.0 * (i % 17) - 2.0 * (i % 5) + 5.0 if i % 2 else None)
            for i in range(200)]
    df = spark.createDataFrame(rows, "id int, a double, b double, label double")
    _, pred = model.fit_and_predict(df, ["a", "b"], "label")
    for r in pred.collect():
        assert math.isclose(r.prediction, 3 * r.a - 2 * r.b + 5, abs_tol=1e-6)


@pytest.mark.parametrize("kind", ["zip", "county"])
def test_arrival_lag_counts_every_page(spark, tiny, kind):
    zp, cp = read_table(spark, tiny, "zip_pages"), read_table(spark, tiny, "county_pages")
    from geoprofile.plans import archive
    lag = archive.archive_arrival_lag(zp, cp).where(F.col("kind") == kind)
    src = zp if kind == "zip" else cp
    assert lag.agg(F.sum("pages")).first()[0] == src.select("page_id").distinct().count()
