"""Tables that the operations read, and those that they keep between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoprofile.sources.storage import stored

__all__ = ["stored", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
