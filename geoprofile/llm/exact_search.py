"""Exact top-k search by inner product with statistics of vector segments.

The inner product of two vectors is half of their squared lengths minus their
squared distance, so the best rows are those with the smallest distance after
allowing for length. A segment's mean and deviation bound the distance from
below: over n components it is at least n times the squared differences of the
means and of the deviations. Vectors are first compared over few long segments,
then over more and shorter ones; only rows that may still beat the current k-th
best get their exact product. Rows with similar statistics lie in one cell, and a
query skips cells whose statistics rule out a better product. No row is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.staging import table
from geoprofile.llm.vectors import matrix, search_cells, usable

TOP = 5
SCALE = 256
#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)
CHUNK_ROWS = 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, times the root of its length.

    The inner product of two vectors is at most that of their statistics: half
    of (squared lengths minus the bound on the squared distance).
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    columns = [f(p, axis=1) * p.shape[1] ** 0.5 for f in (np.mean, np.std) for p in parts]
    return np.stack(columns, axis=1)


def cell_key(vectors: np.ndarray) -> np.ndarray:
    """Statistics of the middle level, by which rows are dealt into cells; narrow vectors are filled up with zeros."""
    statistics = segment_statistics(vectors, LEVELS[1])
    return np.pad(statistics, ((0, 0), (0, 2 * LEVELS[1] - statistics.shape[1])))


def may_beat(query: np.ndarray, bound: float, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Boxes of statistics that may hold a row whose product reaches the bound."""
    most = np.maximum(lows * query, highs * query).sum(axis=1)
    return most + np.abs(most) * 1e-9 + 1e-6 >= bound


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products of each query with its row or with all rows."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if largest < 2**53:
        return (rows @ queries).astype(np.int64)
    return rows.astype(np.int64) @ queries.astype(np.int64)


def _search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        ids, vectors = rows.vec_id.to_numpy(), matrix(rows.vector)
        asked = matrix(queries.vector)
        chunks = range(0, len(ids), CHUNK_ROWS)
        levels = [(segment_statistics(asked, n), segment_statistics(vectors, n)) for n in LEVELS]
        for q, (query_id, known) in enumerate(zip(queries.vec_id, queries.bound, strict=True)):
            best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for start in chunks:
                left = np.arange(start, min(start + CHUNK_ROWS, len(ids)))
                least = max(best[-1] if len(best) == TOP else -np.inf, -np.inf if pd.isna(known) else known)
                if least > -np.inf:
                    for of_query, of_rows in levels:
                        bound = of_rows[left] @ of_query[q]
                        # The slack covers rounding in the statistics.
                        left = left[bound + np.abs(bound) * 1e-9 + 1e-6 >= least]
                left = left[ids[left] != query_id]
                if not len(left):
                    continue
                scores = _products(asked[q], vectors[left])
                best_ids = np.concatenate((best_ids, ids[left]))
                best = np.concatenate((best, scores))
                order = np.lexsort((best_ids, -best))[:TOP]
                best_ids, best = best_ids[order], best[order]
            found.append((np.full(len(best), query_id), best_ids, best))
    columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The five other rows with the largest integer inner product: query_id, rank, vec_id, score.

    Components count as floor(256 * x). is_query selects the queries, as a
    condition on vec_id; ties go to the smaller vec_id. Vectors that are null or
    hold a null or non-finite component take no part, nor do rows without an id.
    Rows that repeat an id count once. Vectors are compared with those of the
    same width; empty ones are left out.
    """
    rows = usable(vectors, id_col, vector_col).where("width > 0").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double")))
    return search_cells(rows, is_query, cell_key, may_beat, _search, TOP, False, "long")


def embedding_products(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """Best products of the embeddings whose id is divisible by `every`, among all."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % every == 0)
