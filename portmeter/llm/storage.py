"""Folders that a job writes and reads again, below the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from portmeter.session import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path that every executor can reach."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read again, so that lost executors cost no rework."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
