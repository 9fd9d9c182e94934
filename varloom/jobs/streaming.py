"""Runnable streaming job: incremental, restartable ingest of VCF record files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from varloom.jobs.common import is_directory, table
from varloom.session import fresh_path
from varloom.sources.samples import header_samples
from varloom.streaming import ingest


def incremental_vcf_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stream the VCF record files that are new since the last run into the table under ``path``.

    Offsets are kept beside the table, so another run with the same path takes
    up where this one ended, without loss or repeats. Returns the distinct
    records of the whole table; without a path a new one is made.
    """
    samples = header_samples(table(spark, data_dir, "vcf_header"))
    schema = table(spark, data_dir, "vcf_records").schema
    out_dir = path or fresh_path(spark, "vcf_ingest")
    # A table stored as a folder of part files streams from that folder; a
    # table stored as one file streams from its folder, restricted to its name.
    table_path = os.path.join(data_dir, "vcf_records.parquet")
    if is_directory(spark, table_path):
        source, pattern = table_path, None
    else:
        source, pattern = data_dir, "vcf_records*.parquet"
    ingest.start_ingest(spark, source, schema, samples, out_dir, os.path.join(out_dir, "offsets"),
                        file_pattern=pattern).awaitTermination()
    return ingest.distinct_records(spark, out_dir)


# ------------------------------------------------- plain-SQL statement of the result
# The streamed result equals this one-pass statement over the same records.

INCREMENTAL_VCF_INGEST_SQL = (
    "WITH h AS (SELECT string_split(text, chr(9)) AS f FROM vcf_header WHERE text LIKE '#CHROM%'), "
    "r AS (SELECT line_no, CASE WHEN regexp_replace(chrom, '^chr', '') = 'M' THEN 'MT' "
    "ELSE regexp_replace(chrom, '^chr', '') END AS chrom, pos, upper(ref) AS ref, upper(alt) AS alt, qual, "
    "filter, info, format, calls FROM vcf_records WHERE len(calls) = (SELECT len(h.f) - 9 FROM h)) "
    "SELECT min(line_no) AS line_no, chrom, pos, ref, string_split(alt, ',') AS alts, "
    "CAST(len(calls) AS INTEGER) AS n_calls FROM r GROUP BY chrom, pos, ref, alt, qual, filter, info, "
    "format, calls")
