"""Prepares a corpus for training: language, repeated lines, near duplicates, benchmark
leaks, pieces.  Every stage works on what the one before kept; an empty table stays empty."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_text.llm import decontaminate, language_id, line_dedup, minmax_dedup, sentencepiece_codec
from cohort_text.llm.queries import MODEL_FILE
from cohort_text.llm.rows import documents, saved, small
from cohort_text.sources.tables import read_table

# Documents of at least this similarity count as near duplicates.
MIN_SIMILARITY = 0.8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; ``lang`` is filled in where it is null.  Texts
    that are null or hold no letter go.  Repeated rows are judged alike."""
    found = language_id.identify(docs, language_id.train(docs)).filter("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less their repeated lines; one of which nothing is left goes.  Null texts and rows
    without ``doc_id`` stay as they are, and equal rows stay equal."""
    left = line_dedup.drop_repeated_lines(docs).filter(r"n_removed = 0 or text rlike '[^\\s]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share four fifths of their shingles or more.
    Texts that are null or blank, and rows without ``doc_id``, are near duplicates of none.  Rows that
    repeat a ``doc_id`` stay or go together."""
    gone = saved(minmax_dedup.near_duplicates(docs, MIN_SIMILARITY).filter("not kept").select("doc_id").distinct(), "duplicates")
    return docs.join(small(gone), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; null and empty texts contain none."""
    found = decontaminate.contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("items") == 0).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces under the model in the folder that TOKENIZER_DIR names; null texts have
    null pieces."""
    return sentencepiece_codec.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)) \
        .select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [("language ID", known_language), ("line dedup", without_repeated_lines), ("near-duplicate dedup", one_of_each_group),
          ("benchmark decontamination", without_benchmarks), ("SentencePiece encoding", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole pipeline over ``documents``; each stage is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
