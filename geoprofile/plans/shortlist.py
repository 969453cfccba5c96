"""Places for a new business that no other place beats on every count."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprofile.sources.storage import cut_lineage

#: Figures that decide, and whether more of them is better.
WISHES = {"population_2016": True, "household_income": True, "cost_of_living": False, "crime_index": False}
BLOCK = 4096
Batches = Iterator[pa.RecordBatch]


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Rows that no other row equals or exceeds in all columns; of equal rows, one stays."""
    left = points[np.lexsort(points.T)[::-1]]
    kept = []
    # In this order, a row can be beaten only by those before it.
    while len(left):
        kept.append(left[0])
        left = left[(left > left[0]).any(axis=1)]
    return np.array(kept).reshape(-1, points.shape[1])


def _values(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names])


def _candidates(names: list[str], block: int) -> Callable[[Batches], Batches]:
    """Drops rows that another row of the same partition beats, holding about ``block`` rows at a time."""
    def run(batches: Batches) -> Batches:
        kept = np.empty((0, len(names)))
        for batch in batches:
            kept = unbeaten(np.concatenate([kept, _values(batch, names)]))
            if len(kept) > block:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, kept.T)), names)
                kept = kept[:0]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, kept.T)), names)
    return run


def _compared(asked: np.ndarray, names: list[str]) -> Callable[[Batches], Batches]:
    """For each row of ``asked``: how many ZIPs of the partition it beats, and whether one beats it."""
    def run(batches: Batches) -> Batches:
        beats, beaten = np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
        for batch in batches:
            values, n = _values(batch, names), batch.column("n").to_numpy()
            for start in range(0, len(values), 1024):
                part = values[start:start + 1024]
                over = np.logical_and.reduce([asked[:, None, i] >= part[None, :, i] for i in range(len(names))])
                under = np.logical_and.reduce([asked[:, None, i] <= part[None, :, i] for i in range(len(names))])
                beats += (over & ~under) @ n[start:start + 1024]
                beaten |= (under & ~over).any(axis=1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, asked.T), pa.array(beats), pa.array(beaten)],
                                         [*names, "n_beaten", "beaten"])
    return run


def location_shortlist(features: DataFrame, wishes: dict[str, bool] = WISHES, block: int = BLOCK) -> DataFrame:
    """ZIPs that no other ZIP beats, with the number of ZIPs that each of them beats.

    A ZIP beats another if it is at least as good in every figure of ``wishes`` and better
    in one. ZIPs lacking a figure are left out and beat nobody. Most ZIPs are ruled out
    inside their partition; what is left is compared with all ZIPs, about ``block`` at a time.
    """
    names = list(wishes)
    good: dict[str, Column] = {f"good_{n}": F.col(n).cast("double") * (1 if more else -1) for n, more in wishes.items()}
    keys = list(good)
    rows = cut_lineage(features.dropna(subset=names).select("zip_code", "state", *names).withColumns(good))
    # ZIPs with the same figures are compared once.
    points = cut_lineage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    schema = ", ".join(f"{k} double" for k in keys)
    left = cut_lineage(points.select(*keys).mapInArrow(_candidates(keys, block), schema))
    blocks = max(1, math.ceil(left.count() / block))
    found = None
    for i in range(blocks):
        asked = left.where(F.pmod(F.xxhash64(*keys), F.lit(blocks)) == i).collect()
        compared = (points.mapInArrow(_compared(np.array(asked, float).reshape(-1, len(keys)), keys),
                                      f"{schema}, n_beaten long, beaten boolean")
                    .groupBy(*keys).agg(F.sum("n_beaten").alias("n_beaten"), F.bool_or("beaten").alias("beaten"))
                    .where("not beaten").drop("beaten"))
        found = compared if found is None else found.union(compared)
    return rows.join(found, keys).select("zip_code", "state", *names, "n_beaten")
