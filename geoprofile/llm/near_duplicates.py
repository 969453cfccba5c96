"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct shingle set gets one signature. Every tree of the forest sorts
the signatures by its own order of the hash functions, so similar sets stand
next to each other, the longer their common prefix the closer. Candidates are
sorted neighbours that share at least a minimal prefix. Where many sets share a
prefix, the tree goes deeper: each such region, at every depth, also pairs its
members with the one set that agrees best with the rest over all trees. This links
a document to the origin of a big family of copies without making all pairs. Regions
are counted over the whole corpus, wherever their rows lie. Candidates are confirmed on the full shingle sets of the whole texts.

Range partitioning splits a big family over many tasks, and exact copies take
part as one set, so no group has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.shingles import jaccard_at_least, mix, shingle_set, words_by_text
from geoprofile.llm.staging import stored, table
from geoprofile.plans.components import linked_groups

PERCENT = 75
TREES = 24
#: Hash values that candidates share at least, and those that a tree sorts by.
PREFIX, DEPTH = 3, 12
#: Sorted neighbours taken on each side, and the size up to which they are enough.
NEIGHBOURS, LARGE = 2, 4
HASHES = TREES * PREFIX

_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 1 << 64, HASHES, dtype=np.uint64) | np.uint64(1)


def _tree_orders() -> np.ndarray:
    """For each tree, its own first hash functions, then others in random order."""
    orders = []
    for t in range(TREES):
        own = np.arange(t * PREFIX, (t + 1) * PREFIX)
        rest = _RNG.permutation(np.setdiff1d(np.arange(HASHES), own))
        orders.append(np.concatenate((own, rest[: DEPTH - PREFIX])))
    return np.array(orders)


_ORDERS = _tree_orders()


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits for the minimum of every hash function over the set.

    They are taken from a hash of the minimum: its own first bits are all zero in large sets.
    """
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype(">u2")


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for words in words_by_text(batch.column("text")):
            shingles = shingle_set(words)
            sizes.append(len(shingles))
            some = len(shingles) > 0
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if some else None)
            signatures.append(signature(shingles).tobytes() if some else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary())], ["id", "n_shingles", "set_key", "signature"])


def _labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and tree, labelled by the tree and its hash values in its order."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(n, HASHES)
        for t, order in enumerate(_ORDERS):
            label = np.empty((n, 1 + 2 * DEPTH), np.uint8)
            label[:, 0] = t
            label[:, 1:] = np.ascontiguousarray(values[:, order]).view(np.uint8)
            fixed = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(label.shape[1]), n, [None, pa.py_buffer(label.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [fixed.cast(pa.binary()), batch.column("id"), batch.column("n_shingles")],
                ["label", "id", "n_shingles"])


def _near_pairs(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of sorted neighbours, from the bytes that each label shares with the next."""
    left, right = [], []
    for k in range(1, NEIGHBOURS + 1):
        near = np.ones(max(0, len(shared) + 1 - k), bool)
        for j in range(k):
            near &= shared[j : j + len(near)] >= 1 + 2 * PREFIX
        at = np.flatnonzero(near)
        left.append(at)
        right.append(at + k)
    return np.concatenate(left), np.concatenate(right)


def _crowded(shared: np.ndarray) -> np.ndarray:
    """Which rows are in a large region, or in one that may go on outside of these rows."""
    starts = np.concatenate(([0], np.flatnonzero(shared < 1 + 2 * PREFIX) + 1))
    sizes = np.diff(np.append(starts, len(shared) + 1))
    chosen = sizes > LARGE
    chosen[[0, -1]] = True
    return np.repeat(chosen, sizes)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of a sorted partition, and with a label and no dst the rows of crowded regions.

    The last rows of a batch also meet the next.
    """
    width = 1 + 2 * DEPTH
    kept = (np.zeros((0, width), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        if not batch.num_rows:
            continue
        new = (np.frombuffer(b"".join(batch.column("label").to_pylist()), np.uint8).reshape(-1, width),
               batch.column("id").to_numpy(), batch.column("n_shingles").to_numpy())
        labels, ids, sizes = (np.concatenate(x) for x in zip(kept, new, strict=True))
        same = labels[1:] == labels[:-1]
        shared = np.where(same.all(axis=1), width, same.argmin(axis=1))
        i, j = _near_pairs(shared)
        fit = 100 * np.minimum(sizes[i], sizes[j]) >= PERCENT * np.maximum(sizes[i], sizes[j])
        a, b = ids[i[fit]], ids[j[fit]]
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
        none = pa.nulls(pairs.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[0]), pa.array(pairs[1]), none.cast(pa.binary()), none.cast(pa.int64())],
            ["src", "dst", "label", "n_shingles"])
        crowd = batch.filter(pa.array(_crowded(shared[len(kept[0]) :])))
        yield pa.RecordBatch.from_arrays(
            [crowd.column("id"), pa.nulls(crowd.num_rows, pa.int64()), crowd.column("label"), crowd.column("n_shingles")],
            ["src", "dst", "label", "n_shingles"])
        kept = labels[-NEIGHBOURS:], ids[-NEIGHBOURS:], sizes[-NEIGHBOURS:]


def _centre_pairs(crowd: DataFrame) -> DataFrame:
    """Pairs (src, dst) of each region's members with its centre, from rows (id, n_shingles, label).

    The origin of a family shares more trees with it than any copy does. So a set
    scores by the sizes of its regions in all trees, in logarithms, lest a few
    huge regions outweigh the rest. Sets that tie are drawn anew in every tree.
    """
    prefix = lambda depth: F.substring("label", 1, 1 + 2 * depth)
    crowd = crowd.withColumn("region", prefix(PREFIX))
    # Merge joins with stored tables: Spark splits a large region over many tasks in these only.
    sizes = stored(crowd.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "near_duplicates")
    crowd = stored(crowd.join(sizes.hint("merge"), "region").drop("region"), "near_duplicates")
    scores = crowd.groupBy("id").agg(F.sum(F.round(1000 * F.log2("size")).cast("long")).alias("score"))
    draw = F.xxhash64("id", F.substring("label", 1, 1))
    members = stored(crowd.join(scores, "id").select("id", "n_shingles", "label", "score", draw.alias("draw")),
                     "near_duplicates")
    members = members.withColumn("region", F.explode(F.array(*map(prefix, range(PREFIX, DEPTH)))))
    centres = stored(
        members.groupBy("region")
        .agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("score", "draw", "id", "n_shingles")).alias("centre"))
        .where("size > 1").select("region", "centre"), "near_duplicates")
    fit = (100 * F.least("n_shingles", "centre.n_shingles") >= PERCENT * F.greatest("n_shingles", "centre.n_shingles"))
    return (members.join(centres.hint("merge"), "region").where(fit & (F.col("id") != F.col("centre.id")))
            .select(F.least("id", "centre.id").alias("src"), F.greatest("id", "centre.id").alias("dst")))


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in at least half of the places.

    Sets that are similar enough agree in three quarters on average; that few
    agreements would be five standard deviations off.
    """
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u2").reshape(-1, HASHES)
                for c in ("src_signature", "dst_signature"))
        yield batch.select(["src", "dst"]).filter(pa.array(2 * (a == b).sum(axis=1) >= HASHES))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        sets: dict[int, np.ndarray] = {}
        for side in ("src", "dst"):
            ids, rows = np.unique(batch.column(side).to_numpy(), return_index=True)
            texts = batch.column(f"{side}_text").take(pa.array(rows))
            sets |= zip(ids.tolist(), map(shingle_set, words_by_text(texts)), strict=True)
        pairs = zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist(), strict=True)
        alike = [jaccard_at_least(sets[a], sets[b], PERCENT) for a, b in pairs]
        yield batch.select(["src", "dst"]).filter(pa.array(alike, pa.bool_()))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate texts, one row per row of docs.

    Returns id_col, n_shingles (distinct five-word shingles), component_id (the
    smallest id that links reach) and kept (the row has that id). Two texts are
    linked when their sets overlap by at least 75 % of their union. Texts
    without words, null or empty, have no shingles and no links. Rows without
    an id link nothing: their component_id is null and they are kept. Repeated
    rows appear as often as in docs. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiles = stored(texts.mapInArrow(
        _profiles, "id long, n_shingles long, set_key binary, signature binary"), "near_duplicates")
    sets = stored(
        profiles.where("id is not null and set_key is not null").groupBy("set_key", "n_shingles")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "near_duplicates")
    forest = (sets.select("id", "n_shingles", "signature")
              .mapInArrow(_labels, "label binary, id long, n_shingles long")
              .repartitionByRange("label").sortWithinPartitions("label", "id"))
    found = stored(forest.mapInArrow(_neighbours, "src long, dst long, label binary, n_shingles long"), "near_duplicates")
    crowd = found.where("label is not null").select(F.col("src").alias("id"), "n_shingles", "label")
    near = found.where("src < dst").select("src", "dst").union(_centre_pairs(crowd)).distinct()
    signed = lambda end: sets.select(F.col("id").alias(end), F.col("signature").alias(f"{end}_signature"))
    pairs = stored(near.join(signed("src"), "src").join(signed("dst"), "dst")
                   .mapInArrow(_promising, "src long, dst long").distinct(), "near_duplicates")
    ends = pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct()
    # Merge joins, whatever the size: a broadcast of pairs would grow with the corpus.
    candidates = stored(texts.join(ends.hint("merge"), "id", "left_semi"), "near_duplicates")
    of = lambda end: candidates.select(F.col("id").alias(end), F.col("text").alias(f"{end}_text")).hint("merge")
    links = stored(
        pairs.join(of("src"), "src").join(of("dst"), "dst")
        .mapInArrow(_confirmed, "src long, dst long").distinct(), "near_duplicates")
    of_set = (sets.select("set_key", "id").join(linked_groups(links), "id", "left")
              .select("set_key", F.coalesce("component_id", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (profiles.select("id", "n_shingles", "set_key").join(of_set, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(table(spark, folder, "documents"))
