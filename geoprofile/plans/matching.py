"""Pairs of similar ZIPs that differ in crime.

Low-crime ZIPs are laid out in small cells of similar figures. A high-crime ZIP looks in
the closest cell first, and then only in those cells that can hold a closer match, so the
work stays far below all pairs of a state.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprofile.plans.figures import SIMILARITY, squared_distance, standardised
from geoprofile.sources.storage import cut_lineage

CELL_ROWS = 256
#: Parts that the ZIPs of one state or cell are dealt to, so that a large one isn't a single task.
PARTS = 8


def in_cells(points: DataFrame, rows: int = CELL_ROWS) -> DataFrame:
    """``points`` (state, distinct point) with a ``cell`` that holds at most ``rows`` of a state.

    Cells that hold more are cut into eight along one figure after the other.
    """
    dimensions = len(SIMILARITY)
    points = cut_lineage(points.withColumn("cell", F.lit(0).cast("long")))
    for step in count():
        value = F.get("point", F.lit(step % dimensions))
        # The least value is also a cut, as all others can equal the largest.
        cuts = F.array_append(F.percentile_approx(value, [i / 8 for i in range(1, 8)]), F.min(value))
        crowded = (points.groupBy("state", "cell").agg(F.count(F.lit(1)).alias("n"), F.array_distinct(cuts).alias("cuts"))
                   .where(F.col("n") > rows).drop("n"))
        if crowded.isEmpty():
            return points
        side = F.size(F.filter("cuts", lambda cut: cut < value))
        points = cut_lineage(
            points.join(crowded, ["state", "cell"], "left")
            .withColumn("cell", F.when(F.col("cuts").isNull(), F.col("cell")).otherwise(F.xxhash64("cell", side)))
            .drop("cuts"))


def _gap(point: Column, box: Column) -> Column:
    """Squared distance from ``point`` to the closest place in ``box``."""
    above = F.zip_with(point, box["low"], lambda x, low: F.greatest(x, low))
    inside = F.zip_with(above, box["high"], lambda x, high: F.least(x, high))
    return squared_distance(point, inside)


def closest_of_state(queries: DataFrame, others: DataFrame, rows: int = CELL_ROWS) -> DataFrame:
    """For each query, the row of ``others`` in its state with the closest point: (zip_code, apart, match).

    Both have zip_code, state and point; ``match`` is a struct of the other columns of
    ``others``, zip_code first. Of equally close rows, the first ZIP code is taken;
    ``apart`` is the squared distance. Queries in a state without others are left out.
    """
    columns = ["zip_code", *[c for c in others.columns if c not in ("zip_code", "state", "point")]]
    distinct = others.groupBy("state", "point").agg(F.min(F.struct(*columns)).alias("match"))
    edge = lambda f: F.array(*[f(F.get("point", F.lit(i))) for i in range(len(SIMILARITY))])
    cells = cut_lineage(in_cells(distinct, rows).groupBy("state", "cell").agg(
        edge(F.min).alias("low"), edge(F.max).alias("high"), F.collect_list(F.struct("point", "match")).alias("members")))
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    boxes = cells.groupBy("state").agg(F.collect_list(F.struct("cell", "low", "high")).alias("boxes")).select("*", parts)
    members = cells.select("state", "cell", "members", parts)

    def best(rows: DataFrame) -> DataFrame:
        apart = F.transform("members", lambda m: F.struct(
            squared_distance(F.col("point"), m["point"]).alias("apart"), m["match"].alias("match")))
        return (rows.join(members, ["state", "cell", "part"]).select("zip_code", F.array_min(apart).alias("best"))
                .groupBy("zip_code").agg(F.min("best").alias("best")).select("zip_code", "best.*"))

    asked = queries.select("zip_code", "state", "point", F.pmod(F.xxhash64("zip_code"), F.lit(PARTS)).cast("int").alias("part"))
    gaps = asked.join(boxes, ["state", "part"]).withColumn("gaps", F.transform("boxes", lambda box: F.struct(
        _gap(F.col("point"), box).alias("gap"), box["cell"].alias("cell")))).drop("boxes")
    first = cut_lineage(best(gaps.withColumn("cell", F.array_min("gaps")["cell"]).drop("gaps")))
    reach = gaps.join(first.select("zip_code", "apart"), "zip_code")
    near = F.filter("gaps", lambda g: g["gap"] <= F.col("apart"))
    return best(reach.select("zip_code", "state", "point", "part", F.explode(near["cell"]).alias("cell")))


def crime_matched_zips(figures: DataFrame, rows: int = CELL_ROWS) -> DataFrame:
    """Each ZIP with crime above its state's median, and the most similar other ZIP of the state.

    ``figures`` are the current figures of all ZIPs with their crime index. Similar means
    close in the standardised figures; differences are those of the ZIP minus its match.
    ZIPs lacking a crime index or one of the compared figures take no part.
    """
    value = F.col("median_house_condo_value").alias("home_value")
    known = cut_lineage(standardised(figures).dropna(subset=["state", "crime_index", *SIMILARITY])
                        .select("zip_code", "state", "point", "crime_index", value))
    medians = known.groupBy("state").agg(F.median("crime_index").alias("median"))
    # One row per state.
    sides = known.join(F.broadcast(medians), "state")
    high = sides.where("crime_index > median").drop("median")
    low = sides.where("crime_index <= median").drop("median")
    return high.join(closest_of_state(high, low, rows), "zip_code").select(
        "zip_code", "state", F.col("match.zip_code").alias("match_zip"), F.sqrt("apart").alias("distance"),
        (F.col("crime_index") - F.col("match.crime_index")).alias("crime_difference"),
        (F.col("home_value") - F.col("match.home_value")).cast("long").alias("home_value_difference"))
