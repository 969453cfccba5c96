"""The corpus pipeline and its stages on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline

COMMON = "the of and to in is that it for was on are with they be at one have this from".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept int, quality string"


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(
        r.choice(COMMON) if i % 2 else f"word{r.randrange(5000)}" for i in range(n)))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Result of each stage, written and read back as run() does."""
    line = "This line stands in very many documents."
    texts = [prose(k) + (f"\n{line}" if k < 30 else "") for k in range(120)]
    texts += [texts[40], texts[41] + " more", "$$$ ### @@@ " * 60, None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or ""), 5, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:1], DOCS).write.parquet(os.path.join(folder, "documents.parquet"))
    docs, out = spark.read.parquet(os.path.join(folder, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(os.path.join(folder, name))
        docs = out[name] = spark.read.parquet(os.path.join(folder, name))
    return folder, out


def test_stages_do_their_work(stages):
    _, out = stages
    names = list(out)
    assert all(out[n].columns == [f.split()[0] for f in DOCS.split(", ")] for n in names[:-1])
    assert {(r.kept, r.quality) for n in names[:-1] for r in out[n].collect()} == {(5, "x")}
    ids = {n: [r.doc_id for r in out[n].collect()] for n in names}
    assert set(range(120)) <= set(ids[names[0]]) and not {122, 123, 124} & set(ids[names[0]])
    texts = {r.doc_id: r for r in out[names[1]].collect()}
    assert sum("very many" in r.text for r in texts.values()) == 1 and set(texts) == set(ids[names[0]])
    assert all(r.n_chars == len(r.text) for r in texts.values())
    assert len(ids[names[2]]) == len(set(ids[names[2]])) and not {120, 121} & set(ids[names[2]])
    assert set(ids[names[3]]) <= set(ids[names[2]]) and sorted(ids[names[4]]) == sorted(ids[names[3]])
    kept = {r.doc_id: " ".join(r.text.lower().split()) for r in out[names[3]].collect()}
    plain = lambda text: text.replace("</w>", "").replace(" ", "")
    assert {r.doc_id: plain(r.decoded) for r in out[names[4]].collect()} == {i: plain(t) for i, t in kept.items()}


def test_run_equals_its_stages(spark, stages):
    folder, out = stages
    last = out[corpus_pipeline.STAGES[-1][0]]
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(last.collect())


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
