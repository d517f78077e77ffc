"""The jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portmeter.llm import embedding_links, filter_audit, language_id, mixing, nearest_vectors, packing, personal_data, similar_texts, storage, text_model, token_counts, token_files, url_rules
from portmeter.llm.tokens import tokenizer_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_files_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as ORC, read them back, and give each document's place and checksum."""
    path = storage.new_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.id_checksums(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def _held_out(parts: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, leaves 2 when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model learned from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(4))
    model = language_id.fit(docs.where("not held_out"), tokenizer_path("piece_bpe_32k.model"))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models learned from six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(7).alias("held_out"))
    return text_model.TextModel(docs.where("not held_out")).score(docs, ["doc_id", "held_out"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Link all documents whose five-word shingles overlap by 80 %, and name each one's group."""
    return similar_texts.similar_texts(_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    rules = [
        url_rules.Rule("allow", "org/"),
        url_rules.Rule("block", "example.org/es/"),
        url_rules.Rule("block", "example.org/en/1"),
        url_rules.Rule("allow", "com/fr/"),
        url_rules.Rule("block", "com/de/"),
    ]
    return url_rules.judge(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sample all documents so that small sources and languages weigh more than they do in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mixing.sample_to_mix(docs).drop("text")


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every sentence of all documents as they fall in the whole texts."""
    return token_counts.section_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors of one label whose cosine is at least 0.93; the smallest id of each group stays."""
    return embedding_links.link(_table(spark, folder, "embeddings"), cosine=0.93)


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, per source of the documents."""
    return filter_audit.audit(filter_audit.filter_outcomes(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the spans that plain rules find."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("rule_spans", 256).alias("base_sha256"), "spans")
