"""Conversation tries and repairs against plain Python; all turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from geoprofile.llm.conversation_repair import SPAN, apply_edits, cheapest_edits, repair_conversations
from geoprofile.llm.prefix_trie import member_digests, prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations):
    members, words = defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
            words[path] = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1]))

    def below(path):
        inner = [below(c) for c in children[path]]
        return (sum(x[0] for x in inner) or 1,
                (len(members[path]) - 1) * words[path] + sum(x[1] for x in inner))

    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p),
             sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)))) for p, m in members.items()}


def test_trie_matches_plain_python(rows):
    r = random.Random(5)
    talks = {c: [(r.choice(["user", ""]), r.choice(["hi there", "", "a b  c"])) for _ in range(r.choice([1, 2, 3, 5, 11]))]
             for c in range(0, 240, 2)}
    talks |= {500 + c: [("user", "same"), ("assistant", f"turn {c % 3}")] for c in range(60)}
    talks[9] = []
    data = [(c, None if d == 0 else d * 2, role or None, text or None)
            for c, turns in talks.items() for d, (role, text) in enumerate(turns)]
    data.append((None, 1, "user", "no conversation"))
    got = prefix_trie(rows(data, TURNS), rows([(c,) for c in talks], "conv_id long")).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_trie(talks)


def test_trie_of_repeated_rows_and_other_columns(rows):
    data = [(1, 1, "user", "x", 5)] * 2 + [(2, 1, "user", "x", 6)]
    got = {tuple(r) for r in prefix_trie(rows(data, TURNS + ", node int")).collect()}
    assert got == plain_trie({1: [("user", "x")] * 2, 2: [("user", "x")]})
    assert prefix_trie(rows([], TURNS)).collect() == []


def test_digest_of_many_ids(rows):
    ends = rows([(i, "all" if i % 3 else "some") for i in range(0, 9000, 7)], "conv_id long, end string")
    got = {r.end: r.ends_sha256 for r in member_digests(ends).collect()}
    assert got == {e: sha(",".join(str(i) for i in range(0, 9000, 7) if bool(i % 3) == (e == "all"))) for e in ("all", "some")}


def plain_edits(initials, faults):
    """Cheapest (cost, audit) by uniform-cost search over whole audits."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, state = heapq.heappop(queue)
        if i == len(initials) and state in ("", "a"):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        for role in allowed:
            if role != "s":
                heapq.heappush(queue, (cost + 3, audit + "I", i, role))
        if i < len(initials):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state))
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                for role in allowed:
                    if role == initials[i]:
                        heapq.heappush(queue, (cost + more, audit + "K", i + 1, role))
                    if role != "s":
                        heapq.heappush(queue, (cost + more + 3, audit + "R", i + 1, role))


def test_edits_match_uniform_cost_search():
    cases = [("".join(i), "".join(f)) for n in range(4) for i in product("sua ", repeat=n) for f in product("bt-", repeat=n)]
    r = random.Random(3)
    cases += [("".join(r.choices("uuaas ", k=n)), "".join(r.choices("bdt-----", k=n))) for n in [9, SPAN, 2 * SPAN + 5] * 30]
    for initials, faults in cases:
        assert cheapest_edits(initials, faults) == plain_edits(initials, faults), (initials, faults)


def test_a_very_long_conversation_is_repaired():
    initials = "s" + "ua" * 4000 + "u" + "ua" * 4000
    assert cheapest_edits(initials, "-" * len(initials))[0] == 3


def test_repairs_follow_the_order_of_roles(rows):
    data = [(1, 1, "user", "Hello."), (1, 2, "user", "Are you there?"), (1, 5, "assistant", "Yes"),
            (2, None, "assistant", "Hi."), (2, 3, "assistant", "Hi."), (2, 4, None, None), (None, 1, "user", "Lost.")]
    got = {r.conv_id: r for r in repair_conversations(rows(data, TURNS), rows([(3,), (1,)], "conv_id long")).collect()}
    one, two, none = got[1], got[2], got[3]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 0, 1, 1)
    assert (one.cost, one.audit) == plain_edits("uua", "--t") and one.repaired_sha256 == sha(one.repaired)
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (0, 1, 1, 0, 2)
    assert (two.cost, two.audit) == plain_edits("aa ", "-db")
    assert tuple(none) == (3, 0, 0, 0, 0, 0, 0, "", sha(""), "")
    assert repair_conversations(rows([], TURNS)).collect() == []


@pytest.mark.parametrize(("audit", "roles"), [("KIKD", ["user", "assistant", "user"]), ("RRI", ["user", "assistant", "user"])])
def test_new_roles_alternate(audit, roles):
    turns = [("user", "a")] * audit.count("K") + [("x", "b")] * (audit.count("R") + audit.count("D"))
    assert [r for r, _ in apply_edits(audit, turns)] == roles
