"""Turn a raw corpus into packed training sequences.

Stages run in order.  Each gets the documents that the one before kept, and
its result is written as Parquet before the next begins, so a lost executor or
a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmeter.llm import language_id, mixing, packing, similar_texts
from portmeter.llm.storage import written
from portmeter.llm.tokens import tokenizer_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts that are in none, or as likely in another, go."""
    model = language_id.fit(docs, tokenizer_path("piece_bpe_32k.model"))
    found = language_id.predict(docs, model).where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") > 0.5))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar_texts.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents so that small sources and languages gain weight, with as many tokens as before."""
    mixed = mixing.sample_to_mix(docs).where("kept")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder: the placed pieces of what was kept."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
