"""Shared helpers for the runnable jobs: table loading and output shapes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from varloom.session import hadoop_path
from varloom.sources.samples import header_samples

REPORT_ROW_COLS = ["row_no", "chrom", "start", "end", "ref", "obs", "gene"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def report_and_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The per-allele report and the sample ids of its ``calls`` array."""
    return table(spark, data_dir, "variant_report"), header_samples(table(spark, data_dir, "vcf_header"))


def report_rows(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(*REPORT_ROW_COLS, *extra)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can read."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()
