"""Removal of lines that many documents share, kept up to date as documents come and go.

The exact state is a table of references (line key, document). From it follow the
counts per line, and from those a cuckoo filter per shard of the key space, which
holds the lines shared by enough documents. Adding documents adds references;
deleting documents removes them, and because a cuckoo filter can delete, only the
keys that cross the threshold change in the filters. Lines of a document are first
looked up in the filter of their shard. The few that pass are then checked against
the exact counts, so a false positive of the filter never drops a line.

Filters travel to the lines shard by shard, in salted partitions; nothing that
grows with the corpus is sent to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoprofile.llm.staging import stored, table

MIN_LENGTH, MIN_DOCUMENTS = 20, 3
#: Shared lines per filter on average, which bounds a filter's size; and parts that look up in each filter.
LINES_PER_SHARD, SALTS = 100_000, 16
#: Filters that even the smallest corpus has.
SHARDS = 64
SLOTS, KICKS = 4, 500
_WHITE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes | None:
    """A 128-bit key of a line stripped and in lower case (ASCII); None if it is short."""
    plain = line.strip(_WHITE).lower()
    if len(plain) < MIN_LENGTH or len(plain) < 4 * MIN_LENGTH and len(plain.decode()) < MIN_LENGTH:
        return None
    return xxhash.xxh3_128_digest(plain)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
            ids += [doc] * len(found)
            keys += found
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())],
                                         ["line_key", "id"])


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (line_key, id) for each document and different long line in it."""
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(_keys, "line_key binary, id long").distinct()


def without_documents(references: DataFrame, deleted: DataFrame) -> DataFrame:
    """The references left after deleting the documents whose ids are in deleted.id."""
    return references.join(deleted.select("id").distinct(), "id", "left_anti").select("line_key", "id")


def shared_lines(references: DataFrame) -> DataFrame:
    """The exact count table of lines that at least three documents hold: n_documents and last_id."""
    return (references.groupBy("line_key")
            .agg(F.count(F.lit(1)).alias("n_documents"), F.max("id").alias("last_id"))
            .where(F.col("n_documents") >= MIN_DOCUMENTS))


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two buckets, so it can be deleted."""

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys, or 64."""
        buckets = 1 << max(4, (2 * keys // SLOTS).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        words = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)[:, 1]
        prints = np.maximum(words & np.uint64(0xFFFF), 1).astype(np.uint16)
        first = ((words >> np.uint64(16)) % len(self.cells)).astype(np.int64)
        return prints, first, first ^ self.step(prints)

    def step(self, prints: np.ndarray) -> np.ndarray:
        return (prints.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.cells) - 1)

    def holds(self, keys: list[bytes]) -> np.ndarray:
        """Whether each key may be in; always true of a key that is."""
        if not len(self.cells):
            return np.ones(len(keys), bool)
        prints, first, second = self.places(keys)
        return ((self.cells[first] == prints[:, None]) | (self.cells[second] == prints[:, None])).any(axis=1)

    def add(self, keys: list[bytes]) -> None:
        """Put keys in; a filter that overflows turns into one that lets every key pass."""
        for mark, first, second in zip(*self.places(keys), strict=True) if len(self.cells) else ():
            bucket = first if (self.cells[first] == 0).any() else second
            for kick in range(KICKS):
                free = np.flatnonzero(self.cells[bucket] == 0)
                if len(free):
                    self.cells[bucket, free[0]] = mark
                    break
                mark, self.cells[bucket, kick % SLOTS] = self.cells[bucket, kick % SLOTS], mark
                bucket ^= int(self.step(np.array([mark]))[0])
            else:
                self.cells = self.cells[:0]
                return

    def remove(self, keys: list[bytes]) -> None:
        """Take out keys that were put in."""
        for mark, *buckets in zip(*self.places(keys), strict=True) if len(self.cells) else ():
            for bucket in buckets:
                held = np.flatnonzero(self.cells[bucket] == mark)
                if len(held):
                    self.cells[bucket, held[0]] = 0
                    break


def _shard(shards: int):
    return F.pmod(F.xxhash64("line_key"), F.lit(shards)).cast("int").alias("shard")


def _changed(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    keys = {added: [*changes.line_key[changes.added == added]] for added in (True, False)}
    if len(old):
        cells = np.frombuffer(old.cells[0], np.uint16).reshape(-1, SLOTS).copy()
        filter_ = CuckooFilter(cells)
        filter_.remove(keys[False])
    else:
        filter_ = CuckooFilter.sized(len(keys[True]))
    filter_.add(keys[True])
    shard = int((old if len(old) else changes).shard.iloc[0])
    return pd.DataFrame({"shard": [shard], "cells": [filter_.cells.tobytes()]})


def update_filters(filters: DataFrame | None, added: DataFrame, removed: DataFrame | None = None,
                   shards: int = SHARDS) -> DataFrame:
    """Filters (shard, cells) after keys join or leave the shared lines; None starts new ones.

    `added` and `removed` hold line_key: lines that reached the threshold since
    the filters were made, and lines that fell below it. `shards` is the number
    of filters, which stays the same for as long as they are kept.
    """
    changes = added.select("line_key", _shard(shards), F.lit(True).alias("added"))
    if removed is not None:
        changes = changes.unionByName(removed.select("line_key", _shard(shards), F.lit(False).alias("added")))
    if filters is None:
        filters = added.sparkSession.createDataFrame([], "shard int, cells binary")
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
        _changed, "shard int, cells binary")


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """References that their shard's filter lets pass; in each group the filter comes first."""
    group, filter_ = None, None
    for batch in batches:
        groups = batch.column("group").to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]))
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if start == stop:
                continue
            rows = batch.slice(start, stop - start)
            if groups[start] != group:
                group, filter_ = groups[start], None
            if (cells := rows.column("cells")[0].as_py()) is not None:
                filter_ = CuckooFilter(np.frombuffer(cells, np.uint16).reshape(-1, SLOTS))
                rows = rows.slice(1)
            if filter_ is not None and rows.num_rows:
                hits = filter_.holds(rows.column("line_key").to_pylist())
                yield rows.select(["line_key", "id"]).filter(pa.array(hits))


def possibly_shared(references: DataFrame, filters: DataFrame, shards: int = SHARDS) -> DataFrame:
    """References whose line may be a shared one, by the filters alone."""
    group = F.col("shard") * SALTS
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
    lines = references.select("line_key", "id", _shard(shards)).select(
        (group + salt).alias("group"), F.lit(None).cast("binary").alias("cells"), "line_key", "id")
    tables = filters.select(F.explode(F.sequence(group, group + SALTS - 1)).alias("group"), "cells",
                            F.lit(None).cast("binary").alias("line_key"), F.lit(None).cast("long").alias("id"))
    return (lines.unionByName(tables).repartition("group")
            .sortWithinPartitions("group", F.col("cells").isNull())
            .mapInArrow(_passing, "line_key binary, id long"))


@dataclass(frozen=True)
class LineIndex:
    """Stored state of a corpus: its references, the lines that enough documents share, and their filters."""

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int


def line_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The state for a corpus; rows that repeat an id are one document."""
    references = stored(line_references(docs, id_col, text_col), "line_references")
    shared = stored(shared_lines(references), "shared_lines")
    shards = SHARDS + shared.count() // LINES_PER_SHARD
    return LineIndex(references, shared, stored(update_filters(None, shared, shards=shards), "line_filters"), shards)


def changed_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The state after documents come (`added`, with texts) and go (`removed`, with ids).

    Added documents replace those of the same id. Only lines of these documents are
    counted anew, and the filters change by the keys that became shared or no longer are.
    A filter that overflows is made anew.
    """
    new = index.references.limit(0) if added is None else stored(line_references(added, id_col, text_col), "line_references")
    gone = [df.select(F.col(id_col).cast("long").alias("id")) for df in (added, removed) if df is not None]
    if not gone:
        return index
    gone = stored(reduce(DataFrame.union, gone).distinct(), "line_references")
    lines = stored(index.references.join(gone, "id", "left_semi").select("line_key").union(new.select("line_key"))
                   .distinct(), "line_references")
    references = stored(index.references.join(gone, "id", "left_anti").select("line_key", "id")
                        .union(new.select("line_key", "id")), "line_references")
    counted = stored(shared_lines(references.join(lines, "line_key", "left_semi")), "shared_lines")
    shared = stored(index.shared.join(lines, "line_key", "left_anti").select(*counted.columns).union(counted),
                    "shared_lines")
    joined = counted.join(index.shared, "line_key", "left_anti")
    left = index.shared.join(lines, "line_key", "left_semi").join(counted, "line_key", "left_anti")
    filters = stored(update_filters(index.filters, joined, left, index.shards), "line_filters")
    full = filters.where(F.length("cells") == 0).select("shard")
    if not full.isEmpty():
        keys = shared.withColumn("shard", _shard(index.shards)).join(full, "shard", "left_semi")
        filters = stored(filters.join(full, "shard", "left_anti").select("shard", "cells")
                         .union(update_filters(None, keys, shards=index.shards)), "line_filters")
    return LineIndex(references, shared, filters, index.shards)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, keys in zip(batch.column("text").to_pylist(), batch.column("keys").to_pylist(), strict=True):
            text = text or ""
            lines, total = [text], text.count("\n") + 1
            if keys:
                drop = set(keys)
                lines = [x for x in text.split("\n") if line_key(x.encode()) not in drop]
            totals.append(total)
            dropped.append(total - len(lines) if keys else 0)
            texts.append("\n".join(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
            ["doc", "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      index: LineIndex | None = None) -> DataFrame:
    """Docs without the long lines that at least three documents share, but for one copy.

    Lines count as the same when they agree without white space at both ends and
    with A-Z in lower case; keys under 20 characters never go. All its copies stay
    in the document with the largest id that holds it. Adds n_lines (before) and
    n_dropped; columns of docs so called are replaced. A null or empty text is one
    empty line, and the result is an empty text. Rows that repeat an id count as
    one document; rows without an id count for nothing and stay whole.

    `index` is the kept state of the corpus that docs belong to, after any changes
    (see changed_index); without it, docs are the corpus.
    """
    index = index or line_index(docs, id_col, text_col)
    hits = possibly_shared(index.references, index.filters, index.shards).join(index.shared, "line_key")
    drops = hits.where("id < last_id").groupBy("id").agg(F.collect_set("line_key").alias("keys"))
    docs = docs.drop("n_lines", "n_dropped")
    # The other columns travel as one, so that their names can't clash.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("doc")
    rows = docs.select(others, F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    doc = T.StructType().add("doc", rows.schema["doc"].dataType).add("text", "string")
    found = (rows.join(drops, "id", "left").select("doc", "text", "keys")
             .mapInArrow(_rewrite, doc.add("n_lines", "long").add("n_dropped", "long")))
    return found.select(*(F.col("text").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns),
                        "n_lines", "n_dropped")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and text digests of the documents table without its shared lines."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))
