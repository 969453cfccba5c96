"""Operations on documents against plain Python, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geoprofile.llm.licenses import RUN, TEMPLATES, Notices, find_licenses
from geoprofile.llm.mixture import mix_sources, take_mix
from geoprofile.llm.near_duplicates import near_duplicates, signature
from geoprofile.llm.personal_data import listed, personal_data
from geoprofile.llm.quality import score_quality
from geoprofile.llm.repeated_lines import (
    CuckooFilter, changed_index, drop_shared_lines, line_index, line_references, shared_lines, update_filters,
    without_documents)
from geoprofile.llm.shards import place_on_shards, slot_owners
from geoprofile.llm.shingles import NOT_ALPHANUMERIC, word_runs, words_by_text
from geoprofile.plans.components import linked_groups

DOCS = "doc_id long, text string"


def words(seed, n=60):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


def edited(base, changes, seed):
    """A copy with some words replaced."""
    out, r = list(base), random.Random(seed)
    for i in r.sample(range(len(out)), changes):
        out[i] = f"new{seed}x{i}"
    return out


def shingles(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    size = min(5, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def test_near_duplicates_match_all_pairs(rows):
    base = [words(k) for k in range(6)]
    texts = [" ".join(edited(b, c, 10 * k + c)) for k, b in enumerate(base) for c in (0, 1, 2, 6)]
    texts += [texts[0].upper(), texts[0], None, "", " \n ", "one two", "One  two", "x", "long " * 30_000]
    data = [(3 * i, t) for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t in data}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(rows([*data, (None, texts[0])], DOCS)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        (i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


@pytest.mark.parametrize("batch", [10_000, 50])
def test_copies_meet_an_origin_with_a_middle_id(spark, rows, batch):
    base, n = words(1, 300), 600
    texts = [(i, " ".join(edited(base, 6 if i != n // 2 else 0, i))) for i in range(n)]
    sets = {i: shingles(t) for i, t in texts}
    origin = sets[n // 2]
    alike = {i for i, s in sets.items() if 100 * len(s & origin) >= 75 * len(s | origin)}
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, batch)
    try:
        got = {r.doc_id: r.component_id for r in near_duplicates(rows(texts, DOCS)).collect()}
    finally:
        spark.conf.unset(setting)
    assert len(alike) > n * 0.9
    assert len({got[i] for i in alike}) == 1


def test_signatures_of_large_unrelated_sets_differ():
    a, b = (np.random.default_rng(k).integers(0, 1 << 64, 200_000, dtype=np.uint64) for k in (1, 2))
    assert np.mean(signature(a) == signature(b)) < 0.1


def test_groups_of_long_chains(rows):
    links = rows([(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 100), (7, 7)], "src long, dst long")
    assert {tuple(r) for r in linked_groups(links).collect()} == {
        *((i, 0) for i in range(61)), (90, 90), (100, 90)}


def test_shared_lines_match_python(rows):
    shared, pair = "This line is in many documents", "this one stands in two documents"
    data = [(1, f"a\n{shared}\n{shared}\nb"), (2, f"  {shared.upper()}\t\n{pair}"), (3, shared), (9, f"{pair}\n{shared}"),
            (4, None), (5, ""), (6, "short\nshort"), (7, "short"), (8, "short"), (10, "ÄÖÜ" * 5), (11, "ÄÖÜ" * 5),
            (12, "ÄÖÜ" * 5), (None, shared)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(
        rows([(*d, 7) for d in data], DOCS + ", n_lines int")).collect()}
    assert got == {1: ("a\nb", 4, 2), 2: (pair, 2, 1), 3: ("", 1, 1), 9: (f"{pair}\n{shared}", 2, 0), 4: ("", 1, 0),
                   5: ("", 1, 0), 6: ("short\nshort", 2, 0), 7: ("short", 1, 0), 8: ("short", 1, 0),
                   10: ("ÄÖÜ" * 5, 1, 0), 11: ("ÄÖÜ" * 5, 1, 0), 12: ("ÄÖÜ" * 5, 1, 0), None: (shared, 1, 0)}


def test_deleting_documents_undoes_their_lines(rows):
    line = "a line of more than twenty characters"
    references = line_references(rows([(i, line) for i in range(4)] + [(0, line)], DOCS))
    assert [tuple(r)[1:] for r in shared_lines(references).collect()] == [(4, 3)]
    left = without_documents(references, rows([(3,), (1,)], "id long"))
    assert shared_lines(left).count() == 0
    filters = update_filters(None, shared_lines(references))
    emptied = update_filters(filters, shared_lines(left), shared_lines(references)).collect()
    assert all(not any(r.cells) for r in emptied)


def test_cuckoo_filter_adds_and_deletes():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    held = CuckooFilter.sized(2000)
    held.add(keys[:2000])
    assert held.holds(keys[:2000]).all() and held.holds(keys[2000:]).mean() < 0.01
    held.remove(keys[:1000])
    assert held.holds(keys[1000:2000]).all() and held.holds(keys[:1000]).mean() < 0.01
    held.add(keys * 20)
    assert held.holds(keys).all()


def test_mix_reaches_targets(rows):
    data = [(i, " ".join("w" * (1 + i % 9)), s) for i in range(4000)
            for s in [("big" if i % 3 else None if i % 2 else "small")]]
    data += [(5000, None, "empty"), (5001, "", "empty")]
    size = defaultdict(int)
    for _, text, source in data:
        size[source] += len((text or "").split())
    open_, left = {"big": 5, "empty": 2, "small": 1, None: 5}, sum(size.values())
    want = {}
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in open_ if share[s] > 3 * size[s]] or list(open_)
        capped = share[over[0]] > 3 * size[over[0]]
        want |= {s: 3 * size[s] if capped else share[s] for s in over}
        left -= sum(want[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    docs = rows(data, DOCS + ", source string")
    got = mix_sources(docs).collect()
    assert got and sorted(got) == sorted(mix_sources(docs).collect())
    taken, source = defaultdict(int), {i: s for i, _, s in data}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        assert r.source_size == size[source[r.doc_id]] and r.taken <= 3 * r.size
        assert r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 9 for s in want)
    words_taken = take_mix(docs).select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    assert words_taken == sum(taken.values())


#: The plain patterns; matches that fail the check are dropped.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda d, m: 14 <= len(d) <= 19 and sum(
        sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda d, m: 10 <= len(d) <= 15),
}


def test_personal_data_spans_match_plain_patterns(rows):
    # Made-up addresses and numbers.
    parts = ["ä ", "a.b@c.de", "_x@y.zz", "@", " ", " ", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "4111111111111111",
             "+49 (0)30 123456-78", ".5.6.7", "x", "\n", "\x01", "👍", "+", "-", "9" * 30, "00255.0.0.1"]
    r = random.Random(4)
    data = [(i, "".join(r.choices(parts, k=12))) for i in range(400)] + [(400, None), (401, ""), (402, "1.2.3.4 " * 3000)]
    for row in personal_data(rows(data, DOCS)).select("doc_id", listed(F.col("seeds")).alias("s")).collect():
        text = data[row.doc_id][1] or ""
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}")
                       for k, (kind, (pattern, fits)) in enumerate(PLAIN.items())
                       for m in re.finditer(pattern, text) if fits(re.sub("[^0-9]", "", m[0]), m[0]))
        assert row.s == ",".join(s[2] for s in spans), text[:200]


def test_contexts_lead_to_unseen_identifiers(rows):
    # Made-up phone numbers; the last has too few digits for the pattern.
    data = [(i, f"please call +1 555 010 {1000 + i} now") for i in range(30)]
    found = personal_data(rows([*data, (99, "please call 555-0100-7 now"), (98, "about 555-0100-7 now")], DOCS))
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert spans[99] == [("phone", "555-0100-7")] and spans[98] == [] and len(spans[1]) == 1


def test_licenses_with_changed_words(rows):
    notice = "This work is licensed under the GNU General Public License, version 3."
    data = [(1, f"Ünder\n{notice} End"), (2, notice.replace("GNU ", "").upper()), (3, "a general public meeting"), (4, None),
            (5, "Released under the MIT license; Licensed under CC BY-NC 4.0")]
    got = {(r.doc_id, r.license, round(r.coverage, 2), r.start, r.end) for r in find_licenses(rows(data, DOCS)).collect()}
    assert got == {(1, "GPL-3.0", 1.0, 6, 75), (2, "GPL-3.0", 0.92, 0, 65), (5, "MIT", 1.0, 0, 30),
                   (5, "CC-BY-NC-4.0", 1.0, 32, 59)}
    assert find_licenses(rows([], DOCS)).count() == 0


@pytest.mark.parametrize(("notice", "license"), [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("Released under the ISC License.", "ISC"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License", "GPL-2.0"),
    ("Released under the Example License.", None),
])
def test_similar_licenses_are_told_apart(notice, license):
    notices = Notices(TEMPLATES)
    runs = word_runs(next(words_by_text(pa.array([notice]), NOT_ALPHANUMERIC)), RUN)
    found = notices.find(notice, runs, np.flatnonzero(np.isin(runs, notices.runs)))
    assert [f[0] for f in found] == ([license] if license else [])


def test_quality_on_held_out_labels(spark, sf001):
    scored = score_quality(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = [r.kept == bool(r.quality) for r in scored.drop("quality").join(labels, "doc_id").collect()]
    assert np.mean(right) > 0.95


def test_clean_texts_of_any_language_are_kept(rows):
    clean = [
        "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and "
        "should act towards one another in a spirit of brotherhood.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
        "sumieniem i powinni postępować wobec innych w duchu braterstwa.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны "
        "поступать в отношении друг друга в духе братства.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。"]
    junk = "WIN $$$ NOW ### CLICK !!! " * 6  # Made up for the test.
    texts = [f"{t} {k}" for t, n in zip([*clean, junk], (60, 10, 10, 10, 10), strict=True) for k in range(n)]
    got = {r.doc_id: r.kept for r in score_quality(rows(list(enumerate(texts)), DOCS)).collect()}
    assert [i for i in got if got[i] != (i < 90)] == []


def test_quality_of_empty_texts(rows):
    data = [(1, None), (2, ""), (3, "The house of the man is on the hill and it is for sale with a garden.")]
    assert {r.doc_id: r.kept for r in score_quality(rows(data, DOCS)).collect()} == {1: False, 2: False, 3: True}
    assert score_quality(rows([], DOCS)).count() == 0


def test_shards_are_even_and_stable(rows):
    names = [f"s{k}" for k in range(10)]
    before, after = slot_owners(names, 1009), slot_owners(names[:-1], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 150
    placed = place_on_shards(rows([(None, 1), (5, 1), (5, 2)], "doc_id long, slot int"), names).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.doc_id == 5}) == 1


def test_identifiers_in_groups_are_discovered(rows):
    """Made-up numbers: the words before international numbers lead to local ones."""
    seeds = [(i, f"Please call +1 555 010 {1000 + i} today") for i in range(40)]
    local = ["555 010 7777", "(555) 010-7777", "555-010-7777", "a" * 70 + "55501077"]
    data = seeds + [(100 + i, f"So please call {v} today") for i, v in enumerate(local)]
    data += [(200, "We sold 555 010 7777 of them"), (201, "12 34 " * 60_000)]
    got = {r.doc_id: [(s.kind, s.value, s.start) for s in r.spans] for r in personal_data(rows(data, DOCS)).collect()}
    assert {i: got[100 + i] for i in range(4)} == {i: [("phone", v, 15)] for i, v in enumerate(local)}
    assert got[200] == got[201] == []


@pytest.mark.parametrize(("notice", "license"), [
    ("Distributed under the terms of the MIT license.", "MIT named"), ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0 named"),
    ("Licensed under the GPLv3", "GPL-3.0 short"), ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", "GPL-3.0 text"),
    ("Distributed under the terms of the Foo license.", None)])
def test_short_license_forms(rows, notice, license):
    found = find_licenses(rows([(1, f"Some words. {notice} More words.")], DOCS)).collect()
    assert [r.license for r in found] == ([license] if license else [])


def test_mix_is_as_near_to_its_targets_as_one_document_allows(rows):
    r = random.Random(6)
    data = [(i, "w " * r.choice([0, 1, 5, 300]), r.choice("aaab") if i % 9 else None) for i in range(300)]
    mixed = mix_sources(rows(data, DOCS + ", source string")).collect()
    source = {i: s for i, _, s in data}
    for name in ("a", "b", None):
        own = [m for m in mixed if source[m.doc_id] == name]
        off = sum(m.taken for m in own) - own[0].target
        # Taking one more copy of the next document, or one less of the last, brings no source nearer.
        assert abs(off) <= max(m.size for m in own) / 2 + 1e-6


def test_extra_columns_may_have_any_name(rows):
    data = [(1, "some words", "a", 1, 2, 3, 4)] * 2
    docs = rows(data, DOCS + ", source string, _cut int, _copy int, doc int, source_cut int")
    assert take_mix(docs).columns == docs.columns and take_mix(docs).first()._copy == 2


def test_training_rows_stay_few_with_a_repeated_text(rows):
    """Good texts, junk, and one text repeated very often."""
    good = [" ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(
        random.Random(k).choices("the of and to in is that it for was on are with they be at one have this".split(), k=60)))
        for k in range(200)]
    data = [(i, t) for i, t in enumerate(good + ["$$$ ### " * 40] * 3000)]
    kept = {r.doc_id for r in score_quality(rows(data, DOCS)).where("kept").select("doc_id").collect()}
    assert not kept & set(range(200, 3200))


def _plain_lines(docs):
    """Texts without shared lines, by counting."""
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    gone = lambda i, line: len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    return {i: "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t in docs.items()}


def test_documents_come_and_go(rows):
    r = random.Random(12)
    lines = [f"Line {k} is shared by some documents{' ' * (k % 3)}" for k in range(12)] + ["short", ""]
    make = lambda ids: {i: "\n".join(r.choices(lines, k=5)) for i in ids}
    frame = lambda docs: rows(list(docs.items()), DOCS)
    cleaned = lambda docs, index: {x.doc_id: x.text for x in drop_shared_lines(frame(docs), index=index).collect()}
    first, more = make(range(20)), make(range(15, 40))
    index = line_index(frame(first))
    assert cleaned(first, index) == _plain_lines(first)
    larger = changed_index(index, added=frame(more))
    assert cleaned(first | more, larger) == _plain_lines(first | more)
    fewer = changed_index(larger, removed=rows([(i,) for i in range(20, 40)], "doc_id long"))
    back = changed_index(fewer, added=frame({i: first[i] for i in range(15, 20)}))
    assert cleaned(first, back) == _plain_lines(first)
    assert {bytes(x.line_key) for x in back.shared.collect()} == {bytes(x.line_key) for x in index.shared.collect()}


def test_lines_with_columns_of_any_name(rows):
    data = [(i, "A line of more than twenty characters", 7, 8, 9) for i in range(3)]
    got = drop_shared_lines(rows(data, DOCS + ", _id int, keys int, id int"))
    assert got.columns == ["doc_id", "text", "_id", "keys", "id", "n_lines", "n_dropped"]
    assert {tuple(x)[1:] for x in got.collect()} == {("", 7, 8, 9, 1, 1), (data[0][1], 7, 8, 9, 1, 0)}
