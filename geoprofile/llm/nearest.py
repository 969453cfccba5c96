"""Approximate nearest neighbours by distances in a low-dimensional stable projection.

Vectors are projected onto a few Gaussian directions. For a vector at distance d,
its squared projected distance over d^2 follows a chi-square distribution. A kd-tree
over the projections of a sample deals the table into cells, and each cell has a
kd-tree of its own. A query starts in its own cell and then visits only cells near
enough. There it walks the tree's leaves from near to far and verifies their
vectors by exact distance. It stops when the projected distance to all that is left is so large that a vector
nearer than the current k-th best would have turned up before with the wanted
probability. So recall is set by CONFIDENCE, not by a limit on candidates.
"""

from __future__ import annotations

import heapq
import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.staging import table
from geoprofile.llm.vectors import matrix, search_cells, usable

NEIGHBOURS = 10
#: Projected dimensions (even) and the probability with which a true neighbour is met.
DIMENSIONS, CONFIDENCE = 16, 0.98
LEAF_ROWS = 64


def chi_square(x: float, dimensions: int = DIMENSIONS) -> float:
    """Probability that a chi-square variable with an even number of dimensions is at most x."""
    term = total = math.exp(-x / 2)
    for k in range(1, dimensions // 2):
        term *= x / 2 / k
        total += term
    return 1 - total


@lru_cache
def stopping_ratio(confidence: float = CONFIDENCE) -> float:
    """The x at which chi_square reaches the confidence."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < confidence else (low, middle)
    return high


class Tree:
    """A kd-tree with bounding boxes; a node is (low, high, rows) or (low, high, left, right)."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.nodes: list[tuple] = []
        self.root = self.build(np.arange(len(points)))

    def build(self, rows: np.ndarray) -> int:
        part = self.points[rows]
        low, high = part.min(axis=0), part.max(axis=0)
        axis = int((high - low).argmax())
        if len(rows) <= LEAF_ROWS or low[axis] == high[axis]:
            node = (low, high, rows)
        else:
            order = np.argpartition(part[:, axis], len(rows) // 2)
            node = (low, high, self.build(rows[order[: len(rows) // 2]]), self.build(rows[order[len(rows) // 2 :]]))
        self.nodes.append(node)
        return len(self.nodes) - 1

    def outwards(self, point: np.ndarray):
        """Leaves by growing squared distance of their box from the point, with that distance."""
        queue = [(0.0, self.root)]
        while queue:
            distance, at = heapq.heappop(queue)
            node = self.nodes[at]
            if len(node) == 3:
                yield distance, node[2]
                continue
            for child in node[2:]:
                low, high = self.nodes[child][:2]
                gap = np.maximum(low - point, point - high)
                np.maximum(gap, 0, out=gap)
                heapq.heappush(queue, (float(gap @ gap), child))


def projected(vectors: np.ndarray) -> np.ndarray:
    """Projections onto directions that depend on the vectors' width only."""
    return vectors @ np.random.default_rng(17).standard_normal((vectors.shape[1], DIMENSIONS))


def near_enough(query: np.ndarray, bound: float, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Boxes of projections that may hold a vector nearer than the bound, by the chi-square test."""
    gaps = np.maximum(np.maximum(lows - query, query - highs), 0)
    return (gaps**2).sum(axis=1) <= stopping_ratio() * bound**2


def _search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        ids, vectors = rows.vec_id.to_numpy(), matrix(rows.vector)
        tree, ratio, asked = Tree(projected(vectors)), stopping_ratio(), matrix(queries.vector)
        for query_id, query, at, bound in zip(queries.vec_id, asked, projected(asked), queries.bound, strict=True):
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            bound = np.inf if pd.isna(bound) else bound
            for distance, leaf in tree.outwards(at):
                bound = min(bound, best[-1]) if len(best) == NEIGHBOURS else bound
                if distance > ratio * bound**2:
                    break
                apart = vectors[leaf] - query
                scores = np.sqrt(np.einsum("ij,ij->i", apart, apart))
                near = ids[leaf] != query_id
                if len(best) == NEIGHBOURS:
                    near &= scores <= best[-1]
                if near.any():
                    best_ids = np.concatenate((best_ids, ids[leaf][near]))
                    best = np.concatenate((best, scores[near]))
                    order = np.lexsort((best_ids, best))[:NEIGHBOURS]
                    best_ids, best = best_ids[order], best[order]
            found.append((np.full(len(best), query_id), best_ids, best))
    columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ten nearest other rows found for each query: query_id, rank, vec_id, score.

    is_query selects the queries, as a condition on vec_id. The score is the
    Euclidean distance; ties go to the smaller vec_id. Vectors that are null or
    zero, or hold a null or non-finite component, take no part, nor do rows
    without an id. Rows that repeat an id count once. Vectors are compared with
    those of the same width.
    """
    rows = usable(vectors, id_col, vector_col, zero=False)
    return search_cells(rows, is_query, projected, near_enough, _search, NEIGHBOURS, True, "double")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """Nearest neighbours of the embeddings whose id is divisible by `every`, among all."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % every == 0)
