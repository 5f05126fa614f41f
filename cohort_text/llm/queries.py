"""The text operators over the tables of one folder: ``documents``, ``labels``, ``pages`` and
``benchmark``.  Every function takes (spark, folder) and reads its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_text.llm import (decontaminate, language_id, license_scan, line_dedup, minmax_dedup, quality_grades, quality_outliers,
                             sentencepiece_codec, source_mix, toxicity, url_filter)
from cohort_text.llm.rows import documents
from cohort_text.sources.tables import read_table, spread

MODEL_FILE = "piece_bpe_32k.model"


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their labels; a label row for a document that has several counts once."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("quality").alias("quality"))
    return read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, rule and verdict."""
    pages = spread(read_table(spark, folder, "pages").select("page_id", "url"))
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "term_weight")


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Each document's pieces, and whether they decode to exactly its text.  The model file
    is by default ``MODEL_FILE`` in the folder named by TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    pieces = sentencepiece_codec.encode(documents(spark, folder).select("doc_id", "text"), model_file)
    return sentencepiece_codec.decode(pieces, model_file).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from three quarters of the labelled ones."""
    weights = toxicity.train(labelled(spark, folder).filter(~held_out(4, 2)))
    docs = documents(spark, folder).select("doc_id", held_out(4, 2).alias("held_out"), "text")
    return toxicity.score_texts(docs, weights).select("doc_id", "held_out", "score", "predicted")


def quality_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade: 0 for poor texts, 1 for sound but toxic ones, 2 for the rest."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))
    model = quality_grades.train(labelled(spark, folder).withColumn("grade", grade))
    return quality_grades.grade_texts(documents(spark, folder).select("doc_id", "text"), model) \
        .select("doc_id", "expected_grade", "p_good", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's benchmark items; documents that contain one are not kept."""
    found = decontaminate.contained_items(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "items", "coverage", (F.size("items") == 0).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return minmax_dedup.near_duplicates(documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names."""
    return license_scan.scan_licenses(documents(spark, folder).select("doc_id", "text")).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics and whether it is kept."""
    return quality_outliers.judge_quality(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out(3, 1).alias("held_out"))
    model = language_id.train(docs.filter("not held_out"))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that repeat elsewhere."""
    return line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text")).select("doc_id", "n_removed", "text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return source_mix.mix(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "copies", "spans")
