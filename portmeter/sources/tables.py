"""Read the input tables of a folder with their declared schemas.

A folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Reading with the declared schema keeps types stable (counters stay
``decimal(20,0)``) and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portmeter.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).ports``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
