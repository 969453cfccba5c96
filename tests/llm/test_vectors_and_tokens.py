"""Vector searches against brute force, and tokens against the tokenizers library."""

import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoprofile.llm.byte_pairs import encode_texts
from geoprofile.llm import vectors as cells
from geoprofile.llm.exact_search import TOP, _search, cell_key, may_beat, top_products
from geoprofile.llm.nearest import NEIGHBOURS, near_enough, nearest_neighbours, projected
from geoprofile.llm.nearest import _search as near_search

VECTORS = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors():
    made = np.random.default_rng(1).normal(size=(600, 24)).astype(np.float32)
    made[5] = made[300] = made[0]
    return made


def odd_rows():
    nan = float("nan")
    return [(1000, None, 1), (1001, [nan] * 24, 1), (1002, [None] * 24, 1), (None, [1.0] * 24, 1), (1003, [1.0, 2.0], 1)]


def with_odd(vectors):
    return [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd_rows() + [(0, vectors[0].tolist(), 0)]


def test_nearest_neighbours_reach_recall(rows, vectors):
    data = [*with_odd(vectors), (2000, [0.0] * 24, 1)]
    got = nearest_neighbours(rows(data, VECTORS), F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, 600, 50):
        exact = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(axis=1))
        exact[q] = np.inf
        best = np.lexsort((np.arange(600), exact))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert np.allclose([r[2] for r in mine], exact[[r[1] for r in mine]], rtol=1e-12, atol=0)
        hits += len({r[1] for r in mine} & set(best.tolist()))
    assert len(got) == 120 and hits >= 0.9 * 120


def test_top_products_are_exact(rows, vectors):
    got = top_products(rows(with_odd(vectors), VECTORS), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        scores[q] = scores.min() - 1
        best = np.lexsort((np.arange(600), -scores))[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [
            (k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert len(got) == 60


def test_searches_of_empty_tables(rows):
    for search in (nearest_neighbours, top_products):
        assert search(rows([], VECTORS), F.col("vec_id") % 50 == 0).count() == 0


def test_tokens_match_the_tokenizers_library(rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["Hello, World!  it's 2024", None, "", "ΟΔΟΣ İx é \x1c é", "<|endoftext|>a<|startoftext|>", "中文 👍🏽", "ab" * 20_000]
    docs = rows([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids binary")
    for r in encode_texts(docs, path, decoded=True).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == struct.pack(f"<{len(ids)}I", *ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_searches_over_many_cells(rows):
    """Clustered vectors, one of them very often, in cells of 100 rows."""
    r = np.random.default_rng(4)
    made = np.concatenate([r.normal(r.normal(0, 9, 12), 1, (250, 12)) for _ in range(8)] + [np.ones((400, 12))]).round(3)
    data = rows([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    usable, queries = cells.usable(data, "vec_id", "embedding"), range(0, 2400, 60)
    asked = F.col("vec_id") % 60 == 0
    near = cells.search_cells(usable, asked, projected, near_enough, near_search, NEIGHBOURS, True, "double", 100)
    hits, found = 0, near.collect()
    for q in queries:
        exact = np.sqrt(((made - made[q]) ** 2).sum(axis=1))
        exact[q] = np.inf
        hits += sum(x.score <= np.sort(exact)[9] + 1e-9 for x in found if x.query_id == q)
    assert len(found) == 10 * len(queries) and hits >= 0.95 * len(found)

    whole = np.floor(made * 256)
    scaled = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    best = cells.search_cells(scaled, asked, cell_key, may_beat, _search, TOP, False, "long", 100).collect()
    want = set()
    for q in queries:
        scores = whole @ whole[q]
        scores[q] = -np.inf
        order = np.lexsort((np.arange(len(made)), -scores))[:TOP]
        want |= {(q, i + 1, int(v), int(scores[v])) for i, v in enumerate(order)}
    assert {tuple(x) for x in best} == want


def test_cells_halve_the_rows():
    keys = np.random.default_rng(3).normal(size=(1000, 3))
    splits = cells.cell_tree(keys, 8)
    assert np.bincount(cells.cell_of(keys, splits), minlength=8).tolist() == [125] * 8
    assert cells.cell_of(keys, []).tolist() == [0] * 1000
