"""Incremental VCF ingest with Structured Streaming.

New VCF record files arriving in a folder are parsed in micro-batches and
appended to a record table; lines whose call count differs from the header's
sample count are kept apart in it. The table is written by Spark's Parquet
file sink, whose commit log together with the stream's checkpoint makes the
output exactly once: a restart or a replayed
batch neither loses nor repeats records, and nothing is overwritten.

The table of distinct records is an aggregate over the appended records: a
record is identified by all of its fields (chromosome without ``chr``,
alleles upper-cased) and keeps the smallest ``line_no``, which makes the
result independent of how the input was split into batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varloom.functions.alleles import canonical_chrom


def normalized_records(records: DataFrame, n_samples: int) -> DataFrame:
    """Records with the identity fields normalised and a validity flag."""
    return records.select(
        "line_no", canonical_chrom("chrom").alias("chrom"), F.col("pos").cast("long").alias("pos"),
        F.upper("ref").alias("ref"), F.upper("alt").alias("alt"), "qual", "filter", "info", "format",
        "calls", F.coalesce(F.size("calls") == n_samples, F.lit(False)).alias("valid"))


def start_ingest(spark: SparkSession, source: str, schema, samples: Sequence[str], out_dir: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True, file_pattern: str | None = None) -> StreamingQuery:
    """Start the ingest streams from Parquet record files in the folder ``source``.

    ``file_pattern`` restricts the files taken from the folder (a glob on the
    file name). ``out_dir`` receives the records, partitioned by whether they
    are valid, so the source is read once; ``checkpoint`` holds the stream's
    offsets and must be on shared storage.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    writer = (normalized_records(reader.parquet(source), len(samples)).writeStream
              .format("parquet").outputMode("append").partitionBy("valid")
              .option("path", os.path.join(out_dir, "records")).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _distinct(records: DataFrame) -> DataFrame:
    # Wide fields are compared by their digest, so calls are not shuffled.
    rest = F.sha2(F.to_json(F.struct("qual", "filter", "info", "format", "calls")), 256)
    kept = records.filter("valid").groupBy("chrom", "pos", "ref", "alt", rest.alias("rest")).agg(
        F.min("line_no").alias("line_no"), F.first(F.size("calls")).alias("n_calls"))
    return kept.select("line_no", "chrom", "pos", "ref", F.split("alt", ",", -1).alias("alts"), "n_calls")


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records written so far, with ``valid``."""
    records = spark.read.parquet(os.path.join(out_dir, "records"))
    # Folder names come back as text.
    return records.withColumn("valid", F.col("valid").cast("boolean"))


def distinct_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per distinct valid record with its smallest line number."""
    return _distinct(ingested(spark, out_dir))


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return ingested(spark, out_dir).filter("not valid").drop("valid")


def batch_distinct_records(records: DataFrame, n_samples: int) -> DataFrame:
    """The same result computed in one batch pass, for comparison with the stream."""
    return _distinct(normalized_records(records, n_samples))
