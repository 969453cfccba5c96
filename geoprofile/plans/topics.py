"""All ZIP topic tables from one reading of the page archive.

Each page is parsed once into the rows of all its topics. These are written as one
table, and every topic table takes its column from there, so neither the parse nor
the other topics are read again. A topic table is split into buckets of pages. A load
replaces the rows of the pages it holds; so loading an archive again, or in parts,
gives the same tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoprofile.plans.zips import TOPICS, page_topics
from geoprofile.sources.buckets import BucketedTable
from geoprofile.sources.storage import run_folder

#: Buckets of each topic table, and topic tables written at the same time.
BUCKETS, AT_ONCE = 16, 4


def load_zip_topics(pages: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Merge the topics of all usable pages into the tables ``out_dir/<topic>`` and return these."""
    spark = pages.sparkSession
    found = page_topics(pages)
    parsed = run_folder(spark, "zip_topics")
    found.write.parquet(parsed)
    found = spark.read.schema(found.schema).parquet(parsed)

    def merged(name: str) -> DataFrame:
        keys = ["page_id", "zip_code"] if TOPICS[name].with_zip else ["page_id"]
        table = BucketedTable(spark, os.path.join(out_dir, name), "page_id", BUCKETS)
        return table.merge(found.select(*keys, F.inline(name)), lambda rows: rows, replaced=found.select("page_id"))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(zip(TOPICS, pool.map(merged, TOPICS), strict=True))


def topic_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored value in long form: topic, page_id, zip_code, item, field, number, text.

    ``item`` joins the values that tell a page's rows apart; ``number`` holds numeric
    values, ``text`` the others.  NULL values are left out.
    """
    def values(name: str, table: DataFrame) -> DataFrame:
        keys = TOPICS[name].keys
        fields = [f for f in table.schema if f.name not in ("page_id", "zip_code", *keys)]
        pairs = []
        for f in fields:
            numeric = isinstance(f.dataType, T.NumericType)
            pairs.append(F.struct(
                F.lit(f.name).alias("field"),
                (F.col(f.name) if numeric else F.lit(None)).cast("double").alias("number"),
                (F.lit(None) if numeric else F.col(f.name)).cast("string").alias("text")))
        item = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
        return table.select(F.lit(name).alias("topic"), "page_id", item.alias("item"), F.inline(F.array(*pairs)))

    every = reduce(DataFrame.unionByName, [values(n, t) for n, t in tables.items()])
    places = tables["geography"].select("page_id", "zip_code")
    return (every.where("number is not null or text is not null").join(places, "page_id")
            .select("topic", "page_id", "zip_code", "item", "field", "number", "text"))
