"""A trie of conversation prefixes with totals of every subtree.

Conversations that start with the same turns share their nodes, so the trie
tells what a cache of prefixes would save. It is built by van Emde Boas
recursion. Sequences are cut at half the largest depth. Every cut prefix gets a
name, which becomes the root of what follows it. Upper parts and lower parts,
each distinct one kept once, are then cut in the same way, all in the same job,
until every part is one turn long and thus a node. The number of jobs grows with
the logarithm of the longest conversation. On the way back, the totals of each
lower tree are grafted onto the cut prefix it hangs from and its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprofile.llm.mixture import word_count
from geoprofile.llm.staging import stored

#: Name of the root, which holds no turn.
ROOT = ""
#: Conversation ids that are joined before their digest is made: at most so many in one text.
IDS_TOGETHER = 1024
TOTALS = ["n_leaves", "saved_tokens"]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, seq): each conversation's turns in order, as (turn, words) with a digest for the turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))
    rows = (turns.where("conv_id is not null")
            .select("conv_id", F.struct(F.col("turn").alias("at"), digest.alias("turn"), word_count(text).alias("words"))
                    .alias("turn")))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("turn"))
    return (rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(in_order.alias("seq"))
            .select("conv_id", F.transform("seq", lambda x: x.dropFields("at")).alias("seq")))


def prefix_names(root: Column, seq: Column) -> Column:
    """Names of the root and of every prefix of seq below it."""
    return F.aggregate(seq, F.array(root), lambda names, x: F.array_append(
        names, F.md5(F.concat(F.element_at(names, -1), x["turn"]))))


def _name(root: Column, seq: Column) -> Column:
    return F.aggregate(seq, root, lambda name, x: F.md5(F.concat(name, x["turn"])))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal ends; parts of a long run may lie in several batches."""
    end, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[str, str]] = []
        for of, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if of != end:
                done += [(end, digest.hexdigest())] if end is not None else []
                end, digest = of, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digest_batch(done)
    if end is not None:
        yield _digest_batch([(end, digest.hexdigest())])


def _digest_batch(done: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)],
                                      ["end", "ends_sha256"])


def member_digests(ends: DataFrame) -> DataFrame:
    """(end, ends_sha256) from (conv_id, end): SHA-256 of the ids with that end, ascending, comma-joined.

    Ids are first joined in parts of neighbouring ids, so that the one task which
    must read a large group in order reads few rows of bounded length.
    """
    part = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("end", part).agg(ids.alias("ids"))
    return (parts.repartition("end").sortWithinPartitions("end", "part").select("end", "ids")
            .mapInArrow(_digests, "end string, ends_sha256 string"))


def _halved(rows: DataFrame, half: int) -> DataFrame:
    """Cut every sequence after `half` turns and keep each distinct part below each root once."""
    head, longer = F.slice("seq", 1, half), F.size("seq") > half
    upper = rows.select("root", "depth", head.alias("seq"), "n_convs", "conv_id")
    lower = rows.where(longer).select(
        _name(F.col("root"), head).alias("root"), (F.col("depth") + half).alias("depth"),
        F.slice("seq", half + 1, half).alias("seq"), "n_convs", "conv_id")
    return (upper.unionByName(lower).groupBy("root", "depth", "seq")
            .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))


def _grafted(totals: DataFrame, parts: DataFrame, half: int) -> DataFrame:
    """Add each lower tree's totals to the cut prefix above it and to that prefix's ancestors in its own part."""
    trees = (totals.where((F.col("depth") - 1) % (2 * half) == half).groupBy(F.col("parent").alias("cut"))
             .agg(*[F.sum(c).alias(c) for c in TOTALS]))
    names = F.slice(prefix_names(F.col("root"), F.col("seq")), 2, half)
    paths = (parts.where((F.col("depth") % (2 * half) == 0) & (F.size("seq") == half))
             .select(names.alias("above")).withColumn("cut", F.element_at("above", -1)))
    grafts = paths.join(trees, "cut").select(F.explode("above").alias("node"), *TOTALS)
    return (totals.unionByName(grafts, allowMissingColumns=True).groupBy("node")
            .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"),
                 *[F.sum(c).alias(c) for c in TOTALS]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversation prefixes.

    turns has conv_id, turn, role and text. A conversation's turns follow `turn`,
    null first; turns of equal number, and repeated rows, all count, in an order
    that depends on their role and text alone. Null roles and texts are empty. Rows
    without a conv_id are left out. `conversations` may list ids (conv_id) of
    conversations that have no turns; they belong to the root alone. Without any
    conversation there is no node. Other columns are ignored.

    Returns one row per distinct sequence of first turns, the empty one included:
    conv_id (the smallest of its conversations), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (words of
    the last turn times the conversations that share it beyond the first, over its
    subtree) and ends_sha256 (of the ids of conversations that end there).
    """
    sequences = stored(turn_sequences(turns, conversations), "prefix_trie")
    whole = stored(sequences.groupBy("seq").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")),
                   "prefix_trie")
    longest = whole.agg(F.max(F.size("seq"))).first()[0]

    rows = whole.where(F.size("seq") > 0).select(F.lit(ROOT).alias("root"), F.lit(0).alias("depth"), "seq",
                                                 "n_convs", "conv_id")
    half, parts = 1 << max(0, (longest or 1) - 1).bit_length(), {}
    while half > 1:
        half //= 2
        rows = parts[half] = stored(_halved(rows, half), "prefix_trie")

    last = F.element_at("seq", -1)
    nodes = rows.select(_name(F.col("root"), F.col("seq")).alias("node"), F.col("root").alias("parent"),
                        (F.col("depth") + 1).alias("depth"), "n_convs", "conv_id", last["words"].alias("words"))
    top = (whole.agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
           .select(F.lit(ROOT).alias("node"), F.lit(0).alias("depth"), "n_convs", "conv_id",
                   F.lit(0).cast("long").alias("words")))
    children = nodes.select(F.col("parent").alias("node"), F.lit(1).alias("child"))
    counted = (nodes.unionByName(top, allowMissingColumns=True).unionByName(children, allowMissingColumns=True)
               .groupBy("node").agg(*[F.max(c).alias(c) for c in ("parent", "depth", "n_convs", "conv_id", "words")],
                                    F.count("child").alias("n_children")))
    counted = stored(counted, "prefix_trie")

    totals = counted.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    for half in sorted(parts):
        totals = stored(_grafted(totals, parts[half], half), "prefix_trie")
    below = totals.where("depth = 1").select(F.lit(ROOT).alias("node"), *TOTALS)
    totals = totals.unionByName(below, allowMissingColumns=True).groupBy("node").agg(*[F.sum(c).alias(c) for c in TOTALS])

    parents = counted.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = member_digests(sequences.select("conv_id", _name(F.lit(ROOT), F.col("seq")).alias("end")))
    none = hashlib.sha256().hexdigest()
    return (counted.join(totals, "node").join(digests.withColumnRenamed("end", "node"), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))
