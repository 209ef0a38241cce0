"""Prepare a document corpus for training: filter, deduplicate, decontaminate and encode.

``STAGES`` are applied in order. Each takes (spark, docs, tables_dir), works on all that
the stage before kept, and returns a DataFrame that is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm import bpe, leaks, quality, repeats, similar
from citylake.llm.queries import default_ranks, table
from citylake.session import materialize


def guarded(docs: DataFrame) -> DataFrame:
    """Id, text, and the other columns under names that no operator uses for its own."""
    return docs.select("doc_id", "text", *[F.col(c).alias(f"own_{k}") for k, c in enumerate(docs.columns)
                                           if c not in ("doc_id", "text")])


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[c if c in ("doc_id", "text") else F.col(f"own_{k}").alias(c) for k, c in enumerate(columns)])


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier good text than not."""
    judged = quality.score_quality(guarded(docs), quality.fit_quality(docs.select("doc_id", "text")))
    return restored(judged.filter("quality >= 0.5"), docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every class of near-duplicates."""
    return similar.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has; of characters that a cut
    leaves incomplete, nothing remains."""
    text = F.expr("try_validate_utf8(cast(kept as string))")
    found = repeats.remove_repeats(guarded(docs)).withColumn("text", F.coalesce(text, repeats.whole_characters("kept")))
    cut = restored(found, docs.columns)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return leaks.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's tokens, as little-endian unsigned 32-bit numbers, and how many."""
    encoded = bpe.encode_texts(docs, default_ranks())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
