"""Placement of rows on named shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size
is prime. Shards take turns claiming their next free slot, so all get an equal
number of slots (or one in proportion to their weight), and when a shard comes
or goes nearly all slots stay with their owner. A row is placed by hashing its
key to a slot and looking the slot up.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.staging import table

#: A prime far above the number of shards; the table is this long whatever the data.
SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS, weights: dict[str, int] | None = None) -> list[int]:
    """The position in `shards` of each slot's owner.

    Shards must be named differently, and be at least one and at most `slots`.
    A shard with weight n claims n slots in each turn.
    """
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names, and at least one slot each")
    turns = []
    for k in sorted(range(len(shards)), key=shards.__getitem__):
        start = xxhash.xxh3_64_intdigest(shards[k], seed=1) % slots
        step = xxhash.xxh3_64_intdigest(shards[k], seed=2) % (slots - 1) + 1
        turns += [[k, start, step]] * (weights or {}).get(shards[k], 1)
    owners, free = [-1] * slots, slots
    while free:
        for turn in turns:
            k, slot, step = turn
            while owners[slot] >= 0:
                slot = (slot + step) % slots
            owners[slot], turn[1] = k, slot
            free -= 1
            if not free:
                break
    return owners


def place_on_shards(rows: DataFrame, shards: list[str], key_col: str = "doc_id",
                    weights: dict[str, int] | None = None) -> DataFrame:
    """Add slot and shard to every row, by key_col; columns of that name are replaced.

    Rows with equal keys go to one shard, also those without a key (null). The
    broadcast table has one row per slot, so its size is fixed.
    """
    owners = slot_owners(shards, SLOTS, weights)
    names = F.array(*map(F.lit, shards))
    lookup = (rows.sparkSession.createDataFrame(list(enumerate(owners)), "slot int, owner int")
              .select("slot", F.get(names, F.col("owner")).alias("shard")))
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(SLOTS)).cast("int")
    placed = rows.drop("slot", "shard").withColumn("slot", slot)
    return placed.join(F.broadcast(lookup), "slot").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, folder: str, n_shards: int = 64) -> DataFrame:
    """Each document's shard, and the one it would have if the last shard were lost."""
    names = [f"shard-{k:05d}" for k in range(n_shards)]
    docs = table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    placed = place_on_shards(docs, names)
    fallback = place_on_shards(placed.select("doc_id", "source", "n_chars", F.col("shard").alias("usual")),
                               names[:-1])
    return fallback.select("doc_id", "source", "n_chars", "slot", F.col("usual").alias("shard"),
                           F.col("shard").alias("shard_if_last_lost"))
