"""Faults of conversations, and the cheapest edits that give them a valid structure.

A valid conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Edits keep, re-role, delete or insert turns at integer
costs; so a repair is a shortest path over a lattice of (turns read, last role kept).
The auction algorithm finds it. A path grows from its start towards the arc with the
lowest cost plus price. When no arc out of its last node is worth that node's price,
the price rises and the path contracts. At the end the prices are a dual solution: an
arc lies on some cheapest path only if its cost equals the price difference of its
ends. Among these tight arcs the alphabetically least sequence of edits is traced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Turns between the layers of the lattice that are settled in turn, from the last one back.
SPAN = 32
#: What may follow: the start, a system, a user or an assistant turn, each as the last role kept.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: White space, which makes no text.
SPACE = " \t\n\v\f\r"
#: Result columns, and the rows per result batch, which bounds the memory for texts.
NEW = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
       "audit": "string", "repaired": "string"}
ROWS = 64

Node = tuple[int, str]


class Lattice:
    """All edits of one conversation, given as each turn's role initial and fault ('b', 'd', 't' or '-')."""

    def __init__(self, initials: str, faults: str) -> None:
        self.initials, self.faults, self.end = initials, faults, len(initials)
        # Deleting a turn that must go, or keeping a truncated one, costs this much on any path.
        least = [{"b": DELETE, "d": DELETE, "t": min(DELETE, TRUNCATED)}.get(f, 0) for f in faults]
        self.prices: dict[Node, int] = {}
        left = 0
        for i in range(self.end, -1, -1):
            left += least[i] if i < self.end else 0
            self.prices |= {(i, state): left for state in FOLLOWS}
        self.goal: Node = (self.end + 1, "")
        self.prices[self.goal] = 0
        self.settled = {self.goal}

    def arcs(self, node: Node) -> list[tuple[str, int, Node]]:
        """Edits out of a node: (initial of the edit, cost, next node)."""
        i, state = node
        out: list[tuple[str, int, Node]] = []
        if i < self.end:
            out.append(("D", DELETE, (i + 1, state)))
            if self.faults[i] not in "bd":
                more = TRUNCATED * (self.faults[i] == "t")
                if self.initials[i] in FOLLOWS[state]:
                    out.append(("K", more, (i + 1, self.initials[i])))
                out += [("R", REROLE + more, (i + 1, role)) for role in FOLLOWS[state] if role in ROLES]
        elif state in FINAL:
            out.append(("", 0, self.goal))
        return out + [("I", INSERT, (i, role)) for role in FOLLOWS[state] if role in ROLES]

    def settle(self, origin: Node) -> None:
        """Raise prices until the origin's is its exact distance to the goal."""
        prices, path = self.prices, [origin]
        while path[-1] not in self.settled:
            node = path[-1]
            cost, following = min((cost + prices[to], to) for _, cost, to in self.arcs(node))
            if cost > prices[node]:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        self.settled.update(path)

    def edits(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits; of several, the alphabetically least."""
        for i in range(self.end - self.end % SPAN, 0, -SPAN):
            for state in FOLLOWS:
                self.settle((i, state))
        start = (0, "")
        self.settle(start)
        # Tight arcs that can be reached, then only those that lead on to the goal.
        tight: dict[Node, list[tuple[str, Node]]] = {}
        back: dict[Node, list[Node]] = {}
        queue = [start]
        for node in queue:
            if node in tight or node == self.goal:
                continue
            tight[node] = [(edit, to) for edit, cost, to in self.arcs(node) if self.prices[node] == cost + self.prices[to]]
            for _, to in tight[node]:
                back.setdefault(to, []).append(node)
                queue.append(to)
        useful, queue = {self.goal}, [self.goal]
        for node in queue:
            new = [n for n in back.get(node, []) if n not in useful]
            useful.update(new)
            queue += new
        node, audit = start, []
        while node != self.goal:
            edit, node = min((edit, to) for edit, to in tight[node] if to in useful)
            audit.append(edit)
        return self.prices[start], "".join(audit)


@lru_cache(100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    return Lattice(initials, faults).edits()


def apply_edits(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired turns; re-roled and inserted ones take the role that the order asks for."""
    out: list[tuple[str, str]] = []
    left = iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if out and out[-1][0][:1] == "u" else "u"]
        out.append((role, text))
    return out


def turn_faults(turns: list[tuple[str, str]]) -> str:
    """First fault of each (role, text): b(lank), d(uplicate of an earlier turn), t(runcated) or -."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        faults.append("b" if not text else "d" if turn in seen else "-" if text[-1] in ".!?" else "t")
        seen.add(turn)
    return "".join(faults)


def examine(rows: list[dict]) -> tuple:
    """The values of NEW for one conversation's rows in order."""
    turns = [(row["role"], row["text"]) for row in rows]
    numbers = {row["turn"] for row in rows} - {None}
    faults, initials = turn_faults(turns), "".join(role[:1] or " " for role, _ in turns)
    cost, audit = cheapest_edits(initials, faults)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)), cost, audit,
            "\n".join(f"{role}:{text}" for role, text in apply_edits(audit, turns)))


def _examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 6 + [pa.string()] * 2
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            found = zip(*map(examine, rows.column("turns").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("conv_id"), *map(pa.array, found, types)], ["conv_id", *NEW])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Audit and repair every conversation.

    turns has conv_id, turn, role and text. Turns follow `turn`, null first; equal
    numbers by role and text, so results don't depend on row order. Null roles and
    texts count as one space. Rows without a conv_id are left out, other columns are
    ignored. `conversations` may list ids (conv_id) that have no turns; they get
    zeros and empty texts. A conversation is repaired in one piece, so each must fit
    into a task's memory.

    Returns conv_id, gaps (missing turn numbers), the turns that are blank, duplicate
    (role and text seen earlier) or truncated (no sentence end), each by its first
    fault, illegal (neighbouring roles out of order), cost, audit (initials of Keep,
    Rerole, Delete, Insert), repaired_sha256, and repaired (role:text per line).
    """
    number = F.col("turn").cast("long").alias("turn")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(number, role, text).alias("turn")))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    found = whole.mapInArrow(_examined, "conv_id long, " + ", ".join(f"{n} {t}" for n, t in NEW.items()))
    return found.select("conv_id", *list(NEW)[:-1], F.sha2("repaired", 256).alias("repaired_sha256"), "repaired")
