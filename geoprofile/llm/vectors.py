"""Shared steps of the vector searches: usable rows, cells of neighbouring rows, and the best rows per query."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoprofile.llm.staging import stored

#: Rows (or queries) that one task holds of a cell, the largest number of cells, and the rows whose keys lay them out.
BLOCK_ROWS, MAX_CELLS, SAMPLE_ROWS = 16_384, 65_536, 16_384


def usable(vectors: DataFrame, id_col: str, vector_col: str, zero: bool = True) -> DataFrame:
    """Rows (vec_id, vector, width) with an id and finite components only; `zero` keeps zero vectors."""
    # Single precision stays as it is, so that half as much is shuffled.
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    vector = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite))
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows.withColumn("width", F.size("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64, copy=False)


def cell_tree(keys: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """Splits (axis, threshold) of a complete binary tree, halving the keys along their widest axis.

    The node after a comparison is at 2 i + 1 if the key is at most the threshold, else at 2 i + 2.
    """
    parts, splits = [keys], []
    while len(parts) < cells:
        halves = []
        for part in parts:
            if len(part):
                axis = int((part.max(axis=0) - part.min(axis=0)).argmax())
                threshold = float(np.median(part[:, axis]))
            else:
                axis, threshold = 0, 0.0
            splits.append((axis, threshold))
            low = part[:, axis] <= threshold
            halves += [part[low], part[~low]]
        parts = halves
    return splits


def cell_of(keys: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of each key."""
    node = np.zeros(len(keys), np.int64)
    if not splits:
        return node
    axes, thresholds = (np.array(x) for x in zip(*splits, strict=True))
    for _ in range(len(splits).bit_length()):
        node = 2 * node + 1 + (keys[np.arange(len(keys)), axes[node]] > thresholds[node])
    return node - len(splits)


def one_per_id(rows: DataFrame) -> DataFrame:
    """Rows with different ids; of those that repeat an id, the one with the smallest vector stays."""
    repeated = stored(rows.groupBy("vec_id").count().where("count > 1").select("vec_id"), "vectors")
    if repeated.isEmpty():
        return rows
    smallest = (rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector"))
                .withColumn("width", F.size("vector")))
    return rows.join(repeated, "vec_id", "left_anti").unionByName(smallest)


def _with_keys(rows: DataFrame, key: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Add `key`, the few numbers by which vectors are laid out; it depends on the vector's width only."""
    @F.pandas_udf("array<double>")
    def keys(vectors: pd.Series) -> pd.Series:
        out: list[np.ndarray | None] = [None] * len(vectors)
        widths = vectors.map(len).to_numpy()
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            for i, numbers in zip(same, key(matrix(vectors.iloc[same])), strict=True):
                out[i] = numbers
        return pd.Series(out, dtype=object)
    return rows.withColumn("key", keys("vector"))


def search_cells(rows: DataFrame, is_query: Column, key: Callable[[np.ndarray], np.ndarray],
                 hopeful: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                 search: Callable[..., pd.DataFrame], k: int, smallest: bool, score_type: str,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k best rows of each query: query_id, rank, vec_id, score.

    A tree over the keys of a bounded sample deals rows into cells of neighbouring keys,
    of about block_rows. Every query first searches its own cell, which gives it a bound,
    and then only cells whose box of keys is `hopeful`, given (key, bound, lows, highs).
    Rows are sent to one task for each block of queries that asks for their cell. Cells that
    one frequent key fills are cut by a hash. Only vectors of the same width meet.
    """
    keyed = stored(_with_keys(one_per_id(rows).withColumn("is_query", is_query), key), "vectors")
    total = keyed.count()
    cells = 1
    while cells * block_rows < total and cells < MAX_CELLS:
        cells *= 2
    sample = keyed.select("key").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).collect() if cells > 1 else []
    splits = cell_tree(np.array([r.key for r in sample]), cells) if sample else []

    @F.pandas_udf("long")
    def cell(keys: pd.Series) -> pd.Series:
        return pd.Series(cell_of(np.array(keys.to_list()), splits))

    placed = stored(keyed.withColumn("cell", cell("key")), "vectors")

    # One row per cell and width: its size, how it is cut, and the box around its keys.
    size = len(placed.select("key").first().key) if total else 0
    ends = [f(F.get("key", F.lit(i))) for f in (F.min, F.max) for i in range(size)]
    boxes = placed.groupBy("width", "cell").agg(
        F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"),
        *([F.array(*ends[:size]).alias("low"), F.array(*ends[size:]).alias("high")] if size else []))
    queries = placed.where("is_query")

    def searched(asked: DataFrame) -> DataFrame:
        """Search the cells that `asked` names per query, in blocks of both."""
        blocks = asked.groupBy("width", "cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("asks"))
        cuts = stored(boxes.select("width", "cell", "parts").join(blocks, ["width", "cell"]), "vectors")
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        deal = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.col(n))
        keys = ["width", "cell", "part", "ask"]
        left = asked.join(cuts, ["width", "cell"]).withColumn("ask", deal("asks", 1)).withColumn("part", every("parts"))
        right = (placed.select("width", "cell", "vec_id", "vector").join(cuts, ["width", "cell"])
                 .withColumn("part", deal("parts", 2)).withColumn("ask", every("asks")))
        # Both sides come from one table; new names of the left columns tell them apart.
        renamed = [F.col(c).alias(c) for c in (*keys, "vec_id", "vector", "bound")]
        return (left.select(*renamed).groupBy(keys)
                .cogroup(right.select(*keys, "vec_id", "vector").groupBy(keys))
                .applyInPandas(search, f"query_id long, vec_id long, score {score_type}"))

    no_bound = F.lit(None).cast("double").alias("bound")
    first = stored(best_per_query(searched(queries.select("width", "cell", "vec_id", "vector", no_bound)), k, smallest),
                   "vectors")
    if boxes.limit(2).count() < 2:
        return first
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("bound"))
    known = [(r.width, r.cell, r.low, r.high) for r in boxes.collect()]
    by_width = {w: tuple(np.array(x) for x in zip(*[b[1:] for b in known if b[0] == w], strict=True))
                for w in {b[0] for b in known}}

    @F.pandas_udf("array<long>")
    def cells_left(width: pd.Series, own: pd.Series, keys: pd.Series, bound: pd.Series) -> pd.Series:
        out = []
        for w, c, q, b in zip(width, own, keys, bound, strict=True):
            ids, lows, highs = by_width[w]
            may = (ids != c) if pd.isna(b) else (ids != c) & hopeful(np.asarray(q), b, lows, highs)
            out.append(ids[may].tolist())
        return pd.Series(out, dtype=object)

    others = (queries.select("width", "cell", "vec_id", "vector", "key").join(bounds, "vec_id", "left")
              .withColumn("cell", F.explode(cells_left("width", "cell", "key", "bound"))))
    second = searched(others.select("width", "cell", "vec_id", "vector", "bound"))
    return best_per_query(first.drop("rank").unionByName(second), k, smallest)


def best_per_query(found: DataFrame, k: int, smallest: bool) -> DataFrame:
    """The k best rows of each query, ranked from 1; ties go to the smaller vec_id."""
    score = F.col("score").asc() if smallest else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
