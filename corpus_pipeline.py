"""From raw documents to training tokens, in stages that each write a table.

Junk documents go, lines that many documents share go, one document stays of each
group of near-duplicates, sources are mixed to their weights, and the texts are
encoded. Every stage reads what the one before it has written, so a run can be
resumed from the last finished table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.byte_pairs import encode_texts
from geoprofile.llm.mixture import take_mix
from geoprofile.llm.near_duplicates import near_duplicates
from geoprofile.llm.quality import score_quality
from geoprofile.llm.repeated_lines import drop_shared_lines
from geoprofile.llm.staging import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts, with their own columns unchanged."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text")
    return score_quality(rows).where("kept").select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines they share with many others."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all rows without an id.

    Ids must be unique: of rows that repeat an id, any one stays, whatever their texts.
    """
    first = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of the sources ask for."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs.select("doc_id", "source", "text"), tokenizer, decoded=True).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate removal", keep_one_of_group),
    ("source mixing", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in sf_dir."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
