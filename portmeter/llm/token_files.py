"""Token ids of a corpus in ORC files that keep document order.

Files are cut at ranges of document ids.  ORC stores the ids run-length
encoded in independent stripes; row indexes and a Bloom filter on ``doc_id``
let a reader skip stripes from metadata alone, and each stripe can be read by
another task.  Every row carries its file's number and its place in the file's
run of ids, so a position in the whole corpus needs only one total per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portmeter.llm.tokens import encoder, with_end

FILE_SCHEMA = "doc_id long, part int, start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, stripe_mb: int = 64) -> None:
    """Encode every whole ``text`` and write ``FILE_SCHEMA`` rows in ascending ``doc_id`` order to ``path``.

    ``end_id`` follows each document's ids.  A null text is an empty one; rows
    with a null ``doc_id`` come first; rows that share a ``doc_id`` are all
    kept, in the order of a hash of their text, which also lets them spread
    over several files.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for b in batches:
            ids, counts = with_end(*encoder(tokenizer).encode(b["text"]), end_id)
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
            columns = [b["doc_id"], b["part"], pa.array(start + ends - counts), pa.array(counts), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start", "n_tokens", "ids"])
            start += int(counts.sum())

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("orc.stripe.size", stripe_mb << 20)
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, with ``start`` counted from the first id of the whole corpus."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(offsets, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def id_checksums(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ids`` replaced by the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b["ids"]
            raw = memoryview(lists.flatten().to_numpy().astype("<u4")).cast("B")
            at = (np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]) * 4).tolist()
            sums = pa.array([zlib.crc32(raw[i:j]) for i, j in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], sums], [*b.schema.names[:-1], "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
