"""Byte-pair encoding of whole texts, and decoding.

Reads a tokenizer file of the common JSON form: words are lower-cased, split by
a pattern, turned into one symbol per UTF-8 byte with an end-of-word mark, and
merged by rank. The merge loop keeps the symbols of a word in a doubly linked
list and the possible merges in a priority queue by rank and position; entries
whose symbols have changed meanwhile are skipped. A word of n bytes takes
n log n steps, so a long run without spaces is no problem.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoprofile.llm.staging import table

#: Encoded words kept per worker, and the longest that are.
KEPT_WORDS, KEPT_LENGTH = 600_000, 40
#: Rows per result batch, which bounds the memory for texts and tokens.
ROWS = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (ids | self.special).items()}
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        end = model["end_of_word_suffix"]
        self.inner = [ids[s] for s in byte_symbols()]
        self.last = [ids[s + end] for s in byte_symbols()]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.kept: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        symbols = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        find = self.merges.get
        queue = [(*found, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
                 if (found := find(pair))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, pair = heapq.heappop(queue)
            j = after[i]
            if j == n or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := find(pair := (merged, symbols[k])):
                    heapq.heappush(queue, (*found, i, pair))
            if (h := before[i]) >= 0 and (found := find(pair := (symbols[h], merged))):
                heapq.heappush(queue, (*found, h, pair))
        return [s for s in symbols if s >= 0]

    def word(self, word: str) -> bytes:
        """Token ids of a word as packed integers, remembered for common lengths."""
        ids = self.merge(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            self.kept[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        kept = self.kept.get
        for part in self.specials.split(text):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            # A capital sigma becomes the same letter wherever it stands in a word.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += [kept(w) or self.word(w) for w in self.words(plain)]
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The vocabulary strings of packed token ids, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(2)
def _byte_pairs(content: str) -> BytePairs:
    return BytePairs(content)


def _encoder(content, text_col: str, decoded: bool, schema: pa.Schema) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                packed = [pairs.encode(text or "") for text in rows.column(text_col).to_pylist()]
                new = {"token_ids": pa.array(packed, pa.binary())}
                if decoded:
                    new["decoded"] = pa.array(map(pairs.decode, packed), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [new[f.name] if f.name in new else rows.column(f.name) for f in schema], schema.names)
    return encode


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """Add token_ids: each whole text's tokens as little-endian unsigned 32-bit integers.

    With decoded, also add the text that the tokens stand for. A null or empty
    text has no tokens and decodes to an empty text. Rows are independent, so
    repeated rows and nulls in other columns change nothing; columns of docs
    that are called like the new ones are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    new = {"token_ids": T.BinaryType()} | ({"decoded": T.StringType()} if decoded else {})
    docs = docs.drop(*new)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, t) for n, t in new.items())])
    names = pa.schema([(n, pa.null()) for n in schema.names])
    return docs.mapInArrow(_encoder(content, text_col, decoded, names), schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of the documents table's tokens and decoded texts."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, path, decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
