"""Versioned, append-only table writes with completion markers.

A table lives in a folder ``root``.  Each write of version ``v`` goes to a
new attempt folder ``root/data/stored_version=v/attempt=<id>``; once the data is
complete a one-row commit record is written under ``root/_commits``.  Readers
take the newest committed attempt of the wanted version, so a rerun of the
same version replaces what readers see without duplicating it, a failed write
is never seen, and nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portmeter.session import shared_root

COMMIT = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_ms", T.LongType()),
        T.StructField("schema", T.StringType()),
    ]
)


def job_root(spark: SparkSession, job: str, inputs: str) -> str:
    """Output folder of a job for one input folder, below the shared folder; different inputs never share one."""
    tag = hashlib.sha256(inputs.rstrip("/").encode()).hexdigest()
    return f"{shared_root(spark)}/portmeter/{job}/{tag}"


class VersionedTable:
    """A folder of versions of one table, each readable once committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as ``version`` and commit it; returns the data path."""
        attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/stored_version={int(version)}/attempt={attempt}"
        w = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        record = self.spark.createDataFrame(
            [(int(version), attempt, path, int(time.time() * 1000), df.schema.json())], COMMIT
        )
        record.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/version={int(version)}/attempt={attempt}"
        )
        return path

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT).json(f"{self.root}/_commits/*/*")
        except Exception as e:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def latest(self, at_most: int | None = None) -> tuple[int, str] | None:
        """(version, path) of the newest committed version, optionally not above ``at_most``."""
        c = self._commits()
        if c is None:
            return None
        if at_most is not None:
            c = c.filter(F.col("version") <= at_most)
        row = c.orderBy(F.col("version").desc(), F.col("committed_ms").desc(), F.col("attempt").desc()).first()
        return None if row is None else (row["version"], row["path"])

    def path_of(self, version: int) -> str | None:
        c = self._commits()
        if c is None:
            return None
        row = (
            c.filter(F.col("version") == int(version))
            .orderBy(F.col("committed_ms").desc(), F.col("attempt").desc())
            .first()
        )
        return None if row is None else row["path"]

    def read_all(self, schema: T.StructType, below: int | None = None, with_version: bool = False, above: int | None = None) -> DataFrame:
        """All committed versions (each at its newest attempt) as one DataFrame, or those between ``above`` and ``below``.

        The plan is one scan joined with the commit records, however many versions there are.
        """
        c = self._commits()
        wanted = [F.col(n) for n in schema.fieldNames()] + ([F.col("stored_version").alias("version")] if with_version else [])
        placed = T.StructType([*schema.fields, T.StructField("stored_version", T.LongType()), T.StructField("attempt", T.StringType())])
        if c is None:
            return self.spark.createDataFrame([], placed).select(wanted)
        newest = c.groupBy(F.col("version").alias("stored_version")).agg(
            F.max_by("attempt", F.struct("committed_ms", "attempt")).alias("attempt")
        )
        rows = self.spark.read.schema(placed).parquet(f"{self.root}/data")
        if below is not None:
            rows = rows.filter(F.col("stored_version") < below)
        if above is not None:
            rows = rows.filter(F.col("stored_version") > above)
        return rows.join(newest, ["stored_version", "attempt"], "left_semi").select(wanted)

    def read(self, version: int | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The committed data of ``version`` (default: the newest), with the schema it was written with.

        An output without rows so reads back as an empty table.
        """
        c = self._commits()
        if c is not None and version is not None:
            c = c.filter(F.col("version") == int(version))
        row = None if c is None else c.orderBy(F.desc("version"), F.desc("committed_ms"), F.desc("attempt")).first()
        if row is None:
            raise FileNotFoundError(f"version {'of any number' if version is None else version} is not committed under {self.root}")
        return self.spark.read.schema(schema or T.StructType.fromJson(json.loads(row["schema"]))).parquet(row["path"])


# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
LONGEST_VALUE = 200  # bytes; file systems take names of at most 255


def folder_value(value: Column) -> Column:
    """``value`` as it can name a folder: long ones are cut and end in their SHA-256, so that they stay distinct."""
    size = F.octet_length(F.regexp_replace(value, ESCAPED, "%XX"))
    return F.when(size > LONGEST_VALUE, F.concat(F.substring(value, 1, 40), F.lit("-"), F.sha2(value, 256))).otherwise(value)


def write_text_by_key(df: DataFrame, key: str, order: str, line: str, root: str) -> str:
    """Write ``line`` as text, one file per ``key`` value, lines sorted by ``order``.

    Rows are hash-partitioned on the key, so each key's lines are written by
    one task into its own ``key=<value>`` folder (see :func:`folder_value`); a
    new attempt folder is used per run.
    """
    attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/attempt={attempt}"
    (
        df.select(folder_value(F.col(key)).alias(key), order, line)
        .repartition(key)
        .sortWithinPartitions(key, order)
        .select(key, line)
        .write.mode("errorifexists")
        .partitionBy(key)
        .text(path)
    )
    return path
