"""Cleans a document table for language-model training and encodes what is left.

``run(spark, data_dir)`` applies ``STAGES`` in order. Every stage reads the
documents that the one before it kept from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from varloom.llm import bpe, decontaminate, language_id, line_dedup, simhash
from varloom.llm.texts import documents, saved

# Documents whose best language is less likely than this are not in any known one.
LEAST_LANGUAGE_SCORE = 0.5
# Documents sent to a Python worker at a time. Spark and the worker both hold a batch of whole texts and its results.
DOCUMENTS_AT_ONCE = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a known language."""
    model = language_id.fit(docs.where(~language_id.held_out()))
    return docs.where(language_id.language(model)["score"] >= LEAST_LANGUAGE_SCORE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one already holds."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))


def with_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, and the text these decode to."""
    return bpe.encode_documents(docs, bpe.tokenizer_text())


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", with_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``."""
    docs = documents(spark, data_dir)
    before = spark.conf.get(BATCH_ROWS)
    if not 0 < int(before) < DOCUMENTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, DOCUMENTS_AT_ONCE)
    try:
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
