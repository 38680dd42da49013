"""Reading named Parquet tables from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
