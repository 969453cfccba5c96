"""Display-text cleaning: every format and key style, on made-up strings."""

import pytest
from pyspark.sql import functions as F

from geoprofile.functions import text as tx

NBSP = " "

SINGLE = [
    ("count", "12,345", 12345), ("count", f"{NBSP}2,708{NBSP}{NBSP}", 2708),
    ("count", "n/a", None), ("count", "3.5", None), ("count", "", None), ("count", "(X)", None),
    ("count-note", "310 (200 married)", 310), ("count-note", "310", 310),
    ("count-note", "2,753 (688 vacant)", 2753), ("count-note", "-", None),
    ("number", " 96.4 ", 96.4), ("number", "N/A", None), ("number", "1d", None),
    ("percent", "7.5%", 7.5), ("percent", ": 7.5%", 7.5), ("percent", " 26.6%", 26.6),
    ("percent", " N/A", None), ("percent", "9", None),
    ("money", "$61,200", 61200), ("money", " $61,200", 61200), ("money", "$ 785", 785),
    ("money", "-", None),
    ("unit", "804.57 sq. mi.", 804.57), ("unit", "6 people per square mile", 6.0),
    ("unit", "43.9 years", 43.9), ("unit", "56.5 minutes", 56.5), ("unit", "1,836.4 sq. mi.", 1836.4),
    ("unit", "n/a", None), ("unit", "2.5", None), ("number", "2.60", 2.6),
    ("paren-percent", " (49.6%)", 49.6), ("paren-percent", "49.6%", None),
    ("past-money", " ($40,100 in 1999)", 40100), ("past-money", "$40,100", None),
]


def test_single_formats(spark):
    df = spark.createDataFrame([(i, f, s) for i, (f, s, _) in enumerate(SINGLE)],
                               "i int, fmt string, s string")
    exprs = [F.when(F.col("fmt") == f, tx.parse(f, F.col("s")).cast("double"))
             for f in sorted({f for f, _, _ in SINGLE})]
    got = {r.i: r.v for r in df.select("i", F.coalesce(*exprs).alias("v")).collect()}
    for i, (fmt, s, want) in enumerate(SINGLE):
        assert got[i] == (None if want is None else float(want)), (fmt, s)


COMPOUND = [
    ("percent-money", "0.7% ($1,450)", {"percent": 0.7, "money": 1450}),
    ("percent-money", "n/a ($1,450)", {"percent": None, "money": 1450}),
    ("money-percent", "$1,450 (0.7%)", {"money": 1450, "percent": 0.7}),
    ("money-percent", " $3,702 (N/A)", {"money": 3702, "percent": None}),
    ("count-was", " 446,563 (it was 328,038 in 2000)", {"count": 446563, "was": 328038}),
    ("population", " 2,116,969 (74% urban, 26% rural); it was 1,974,297 in 2000",
     {"total": 2116969, "urban": 74, "rural": 26, "total_2000": 1974297}),
]


@pytest.mark.parametrize("fmt,s,want", COMPOUND)
def test_compound_formats(spark, fmt, s, want):
    parts = tx.compound_parts(fmt, F.lit(s))
    row = spark.range(1).select(*[c.alias(k) for k, c in parts.items()]).first().asDict()
    assert row == {k: (None if v is None else float(v)) for k, v in want.items()}


def test_signed_money_keeps_every_digit(spark):
    rows = spark.createDataFrame([("-$2,300",), ("$7,513",), ("n/a",)], "s string")
    m, sign = tx.signed_money(F.col("s"))
    got = [tuple(r) for r in rows.select(m, sign).collect()]
    assert got == [(2300, "-"), (7513, ""), (None, "")]


KEYS = [
    ("plain", " Drove a car alone ", "drove_a_car_alone"),
    ("plain", "$10,000 to $14,999", "$10,000_to_$14,999"),
    ("no-comma", "Bottled, tank, or LP gas", "bottled_tank_or_lp_gas"),
    ("no-colon", "Fatalities:", "fatalities"),
    ("no-colon", "Fatal accidents caused by drunken drivers:", "fatal_accidents_caused_by_drunken_drivers"),
    ("price", "Mobile homes:", "mobile_homes"),
    ("price", "In 2-unit structures: ", "in_2-unit_structures_"),
    ("race", "White population", "white"),
    ("race", "Two or more races population", "two_or_more_races"),
    ("race", "Other race", "other_race"),
    ("plain", "Écoles Privées", "écoles_privées"),
]


def test_key_styles(spark):
    df = spark.createDataFrame([(s, lab) for s, lab, _ in KEYS], "style string, label string")
    out = df.select(F.coalesce(*[F.when(F.col("style") == st, tx.key_for(st, F.col("label")))
                                 for st in sorted({k[0] for k in KEYS})]).alias("k")).collect()
    assert [r.k for r in out] == [k for _, _, k in KEYS]


def test_place_key(spark):
    row = spark.range(1).select(
        tx.place_key(F.lit("Fire stations in zip code 88424-0049:")).alias("a"),
        tx.place_key(F.lit("Parks in zip code 85003 (some):")).alias("b")).first()
    assert (row.a, row.b) == ("fire_stations", "parks")


def test_url_segment(spark):
    urls = ["http://places.example/zips/08494-3229.html?src=nav",
            "https://places.example/zips/08494-3229.html#top", "http://places.example/",
            "http://places.example/county/Two%20Words_County-QA.html"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(tx.url_segment(F.col("u"))).collect()]
    assert got == ["08494-3229", "08494-3229", "", "Two%20Words_County-QA"]
