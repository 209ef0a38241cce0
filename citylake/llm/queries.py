"""Corpus jobs over the tables of one folder: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm import (bpe, chat, divergence, language, leaks, licences, neighbours, quality, repeats, simhash,
                          similar, toxicity)
from citylake.session import materialize


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_ranks() -> str:
    """The vocabulary that encoding uses unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(parts: int, part: int):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations for training and read back what the windows say."""
    return chat.read_back(materialize(chat.format_chats(turns), "chats"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their coverage of the licence's template."""
    return licences.find_licences(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return similar.join_similar(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_copies", "n_links")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages; a quarter of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.filter(~held_out(4, 2)))
    return language.predict_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores; a fifth of the labels is held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels").filter(~held_out(5, 0)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages that an earlier one has."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of what they decode to."""
    path = ranks_path or default_ranks()
    decoded = bpe.decode_texts(bpe.encode_texts(table(spark, tables_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place most similar to it."""
    return leaks.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned without labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", (F.col("quality") >= 0.5).alias("kept"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their use of terms."""
    return divergence.audit_sources(table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it is in."""
    return simhash.group_by_fingerprint(table(spark, tables_dir, "documents"))
