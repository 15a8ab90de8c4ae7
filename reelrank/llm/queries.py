"""The operators of this package applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and returns one row per document, piece
or match; its docstring says which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (fill_middle, fingerprints, languages, line_dedup, mixing, packing, quality, secret_scan, simhash,
                          suffix_dedup, topk, toxicity)

PREDICTED_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", F.coalesce(_fold(folds) == held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or but for one character or a few words."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier in the corpus."""
    return suffix_dedup.remove_repeated_strings(_table(spark, folder, "documents")).drop("kept")


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two folds of the labels in three."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return _scored(toxicity.score_toxicity(docs, toxicity.fit_weights(docs, labels)), 3, 1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three folds of the labels in four."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return _scored(quality.score_quality(docs, *quality.fit_quality(docs, labels)), 4, 2)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document, and its likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weights 5, 2 and 1 takes of every document."""
    return mixing.mix_plan(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with hashes of its output and of the text restored from it."""
    texts = fill_middle.fill_in_middle(_table(spark, folder, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four folds of the documents in five."""
    docs = _table(spark, folder, "documents")
    told = languages.tell_languages(docs, languages.fit_languages(docs.where(_fold(5) != 0)))
    return told.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
