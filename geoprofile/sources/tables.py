"""Readers for the page archive, seed lists and crime files.

Every table is read with an explicit schema (no inference), so a ZIP code
such as ``00501`` keeps its leading zeros and a schema drift fails loudly.
Paths are arguments; nothing here names a particular folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("archived_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

POSTAL_SCHEMA = T.StructType([
    T.StructField("zip_code", T.StringType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

COUNTY_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CRIME_ROWS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("crime_index", T.StringType()),
])

SCHEMAS = {
    "zip_pages": ARCHIVE_SCHEMA,
    "county_pages": ARCHIVE_SCHEMA,
    "postal_codes": POSTAL_SCHEMA,
    "county_lines": COUNTY_LINES_SCHEMA,
    "crime_rows": CRIME_ROWS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables from folder ``base``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_archive(spark: SparkSession, base: str, kind: str = "zip") -> DataFrame:
    """The page archive of ``kind`` ``zip`` or ``county``."""
    return read_table(spark, base, f"{kind}_pages")


def scan_page_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a page archive saved as Parquet, JSON lines, or one file per page.

    For ``fmt='files'`` each file becomes a row whose ``url`` is the file
    path and whose ``html`` is the whole file text.
    """
    if fmt == "parquet":
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if fmt == "json":
        return spark.read.schema(ARCHIVE_SCHEMA).json(path)
    if fmt == "files":
        from pyspark.sql import functions as F
        return (spark.read.text(path, wholetext=True)
                .select(F.col("_metadata.file_path").alias("url"), F.col("value").alias("html")))
    raise ValueError(fmt)


def scan_postal_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered postal-code CSV (every data row kept) as the seed table."""
    csv_schema = T.StructType([
        T.StructField("Zip Code", T.StringType()),
        T.StructField("Place Name", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("State Abbreviation", T.StringType()),
        T.StructField("County", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ])
    df = spark.read.csv(path, schema=csv_schema, header=True, ignoreTrailingWhiteSpace=True)
    return df.toDF(*[f.name for f in POSTAL_SCHEMA.fields])


def scan_county_list_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<ST>_counties.txt`` files as ``county_lines`` rows."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    raw = spark.read.text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"))
    w = Window.partitionBy("file_name").orderBy("_order")
    return raw.select("file_name", F.row_number().over(w).cast("int").alias("line_no"), "line")


def scan_crime_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<ST>_crime.csv`` files as ``crime_rows`` rows."""
    from pyspark.sql import functions as F
    schema = T.StructType([T.StructField("zip_code", T.StringType()),
                           T.StructField("crime_index", T.StringType())])
    df = spark.read.csv(path, schema=schema, header=True)
    return df.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
                     "zip_code", "crime_index")
