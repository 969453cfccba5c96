"""Mixing of sources to target weights with hash thresholds.

Every document has a fixed pseudo-random place on a line, by a hash of its id.
A source's share is cut off at a place on that line: word counts are summed in a
histogram of coarse buckets, the bucket where the budget runs out is split into
finer ones, and so on. No documents are sorted or collected, and the same ids are
taken on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoprofile.llm.staging import stored, table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Buckets of each histogram, and how often the boundary bucket is refined.
BUCKET_BITS, LEVELS = 10, 4


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source its words and the words it should give to the mix.

    Weights go to the sources by code point, null last, and repeat. A source
    gives at most three times what it has; what is beyond is shared by weight
    among the others. That is a common level L with targets min(weight * L, limit).
    The targets are concave in L, so L is the largest value that any number of
    the tightest sources at their limit would leave for the rest.
    One row per source passes through a window.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))).cast("int"))
    limited = sources.select("source", "source_size", weight.alias("weight"),
                             (F.col("source_size") * float(MAX_REPEATS)).alias("limit"))
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    rest = tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("weight") * F.col("level"), "limit").alias("target")))


def _digit(level: int) -> Column:
    """The bucket of a document at a level: the next bits of its place."""
    shifted = F.shiftrightunsigned("place", 64 - BUCKET_BITS * (level + 1))
    return shifted.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _place(id_col: str) -> Column:
    return F.xxhash64(F.lit("mixture"), F.col(id_col))


def _same_source(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def source_cuts(sizes: DataFrame) -> DataFrame:
    """Per source its size, target, whole copies of all documents, and the place up to which one more is due.

    sizes has source, size and place.
    """
    targets = stored(source_targets(sizes), "mixture")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    cuts = targets.select(
        F.col("source").alias("of"), "source_size", "target", whole.alias("copies"),
        F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)).alias("budget"),
        F.lit(0).cast("long").alias("cut"))
    for level in range(LEVELS):
        # Documents below the cut so far are within the budget; those in the bucket at the cut are open.
        prefix = F.shiftrightunsigned("place", 64 - BUCKET_BITS * level) if level else F.lit(0).cast("long")
        histogram = (sizes.join(cuts, _same_source("source", "of") & (prefix == F.col("cut")))
                     .groupBy("of", _digit(level).alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.first("budget").alias("budget")))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        within = F.col("upto") <= F.col("budget")
        inside = (histogram.withColumn("upto", upto).groupBy(F.col("of").alias("source"))
                  .agg(F.max(F.when(within, F.col("upto"))).alias("words"),
                       F.min(F.when(~within, F.struct("bucket", "upto"))).alias("edge")))
        last = F.lit((1 << BUCKET_BITS) - 1)
        # In the end the document at the edge is taken if its source is nearer to the target with it.
        with_edge, without = F.col("edge.upto") - F.col("budget"), F.col("budget") - F.coalesce("words", F.lit(0))
        nearer = F.when(with_edge < without, 1).otherwise(0) if level == LEVELS - 1 else F.lit(0)
        cuts = stored(
            cuts.join(inside, _same_source("source", "of"), "left").select(
                "of", "source_size", "target", "copies",
                (F.col("budget") - F.coalesce("words", F.lit(0))).alias("budget"),
                (F.shiftleft("cut", BUCKET_BITS) + F.coalesce("edge.bucket", last) + nearer).alias("cut")), "mixture")
    return cuts


def _copies(place: Column, cuts: str = "") -> Column:
    below = F.shiftrightunsigned(place, 64 - BUCKET_BITS * LEVELS) < F.col(f"{cuts}cut")
    return (F.col(f"{cuts}copies") + F.when(below, 1).otherwise(0)).cast("int")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"), _place(id_col).alias("place")), "mixture")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes, one row per row of docs.

    Returns id_col, size (words), source_size, target (of the source) and taken:
    a multiple of size, for the whole copies that fit into the target and one more
    for documents up to the cut, which lies where the source is nearest to its target. Null and empty texts have size 0; null is a
    source of its own. Rows that share an id share their place, so they are taken
    or left together.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    return sizes.join(source_cuts(sizes), _same_source("source", "of")).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * _copies(F.col("place"))).cast("long").alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, each as often as mix_sources takes it."""
    cuts = source_cuts(_sizes(docs, id_col, text_col, source_col)).select(
        F.struct("of", "copies", "cut").alias("source_cut"))
    # The documents travel as one column, so that none of theirs can clash with the others.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    repeated = F.explode(F.array_repeat(F.lit(0), _copies(_place(f"doc.`{id_col}`"), "source_cut.")))
    return (rows.join(cuts, F.col(f"doc.`{source_col}`").cast("string").eqNullSafe(F.col("source_cut.of")))
            .select("doc", repeated.alias("copy")).select("doc.*"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the documents table."""
    return mix_sources(table(spark, folder, "documents"))
