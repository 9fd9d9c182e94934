"""Sinks: delimited reports, per-sample folders, VCF text, published databases.

Jobs write into a fresh folder they create (under the session's checkpoint
folder unless a path is given) and read the written table back, so the
returned DataFrame is exactly what was written and its lineage is cut.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from varloom.session import hadoop_path
from varloom.sources.databases import upsert_clinvar_releases

log = logging.getLogger(__name__)

MISSING_TEXT = "."


def _text_safe(df: DataFrame, list_sep: str = ",") -> DataFrame:
    """Arrays joined with ``list_sep`` and structs or maps as JSON, for text sinks."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, ArrayType):
            c = F.array_join(c.cast("array<string>"), list_sep)
        elif isinstance(f.dataType, (StructType, MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_report(df: DataFrame, path: str, fmt: str = "tsv", header: bool = True,
                 missing: str = MISSING_TEXT, mode: str = "error",
                 partition_by: Sequence[str] = ()) -> None:
    """Write a headed TSV/CSV (missing values as ``.``) or Parquet result table."""
    writer_df = df if fmt == "parquet" else _text_safe(df)
    w = writer_df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt in ("tsv", "csv"):
        w.csv(path, sep="\t" if fmt == "tsv" else ",", header=header, nullValue=missing,
              emptyValue="", quote='"', escape='"')
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_written_report(spark: SparkSession, path: str, schema: str, fmt: str = "tsv",
                        missing: str = MISSING_TEXT) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.csv(path, sep="\t" if fmt == "tsv" else ",", header=True, schema=schema,
                          nullValue=missing, quote='"', escape='"')


def write_per_sample(long_df: DataFrame, path: str, sample_col: str = "sample_id",
                     fmt: str = "parquet", order_cols: Sequence[str] = ("row_no",)) -> None:
    """One folder per sample (``sample_id=<id>``), rows in ``order_cols`` order within it.

    Range partitioning on the sample and then ``order_cols`` keeps each task
    on one or a few samples (few files per folder) but splits a sample that
    holds a large share of the rows over several tasks, where hashing on the
    sample alone would give it one task.
    """
    order = [c for c in order_cols if c in long_df.columns]
    clustered = long_df.repartitionByRange(sample_col, *order).sortWithinPartitions(sample_col, *order)
    write_report(clustered, path, fmt=fmt, partition_by=[sample_col])


def write_variant_list(df: DataFrame, path: str, include_score: bool = True) -> None:
    """Headerless tab-separated ``chrom start end ref alt [score]`` lines."""
    cols = ["chrom", "start", "end", "ref", "alt"] + (["score"] if include_score else [])
    df.select(*cols).write.csv(path, sep="\t", header=False, nullValue="", emptyValue="")


def write_vcf_text(lines: DataFrame, path: str, order_col: str = "seq") -> None:
    """Write numbered text lines as a VCF split into ordered part files.

    The lines are range-partitioned on ``order_col`` and sorted within each
    partition, so part ``i`` holds only lines that come before those of part
    ``i + 1``: concatenating the part files in name order (``cat part-*``)
    gives the VCF, header first. No single task handles the whole file.
    """
    (lines.repartitionByRange(order_col).sortWithinPartitions(order_col)
     .select("text").write.text(path))


def write_sample_vcfs(lines: DataFrame, path: str) -> None:
    """Write ``lines(sample_id, part, place, text)`` as one VCF per sample: ``sample_id=<id>/part-*``.

    As in :func:`write_vcf_text`, a sample's part files in name order are its
    VCF. All samples are written in one pass; a large one is split over tasks.
    """
    order = ("sample_id", "part", "place")
    (lines.repartitionByRange(*order).sortWithinPartitions(*order).select("sample_id", "text")
     .write.partitionBy("sample_id").text(path))


def read_vcf_parts(spark: SparkSession, path: str) -> list[str]:
    """The part files of a folder written by :func:`write_vcf_text`, in file order."""
    fs, jvm_path = hadoop_path(spark, path)
    names = [st.getPath().toString() for st in fs.listStatus(jvm_path)]
    return sorted(n for n in names if os.path.basename(n).startswith("part-"))


class ClinvarStore:
    """A clinical database under ``root`` that takes in one release after another.

    Each chromosome's rows lie in a folder of their own. A merge writes new
    folders for the chromosomes that the release holds and then a list of all
    current folders. The newest complete list is the database, so a merge that
    failed half-way changes nothing, readers see either the old or the new
    state, and any later session can go on. Merging the same release again
    yields the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _lists(self) -> list[tuple[int, bool]]:
        """Number of every list of folders on storage, and whether it is complete."""
        fs, root = hadoop_path(self.spark, os.path.join(self.root, "lists"))
        if not fs.exists(root):
            return []
        found = [entry.getPath() for entry in fs.listStatus(root)]
        return sorted((int(path.getName()), fs.exists(hadoop_path(self.spark, f"{path.toString()}/_SUCCESS")[1])) for path in found)

    def folders(self) -> dict[str, str]:
        """The current folder of each chromosome; empty before the first merge."""
        complete = [number for number, done in self._lists() if done]
        if not complete:
            return {}
        return {row["chrom"]: row["folder"] for row in self.spark.read.parquet(self._list_path(complete[-1])).collect()}

    def _list_path(self, number: int) -> str:
        return os.path.join(self.root, "lists", f"{number:05d}")

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.parquet(*(os.path.join(self.root, folder) for folder in folders))

    def read(self) -> DataFrame | None:
        """The current database, or None before the first merge."""
        folders = self.folders()
        return self._read(folders.values()) if folders else None

    def merge(self, release_rows: DataFrame) -> DataFrame:
        """Merge a release and return the new current database."""
        folders = self.folders()
        touched = [row["chrom"] for row in release_rows.select("chrom").distinct().collect()]
        if touched:
            before = [folders[chrom] for chrom in touched if chrom in folders]
            merged = upsert_clinvar_releases(self._read(before) if before else None, release_rows)
            number = max((number for number, _ in self._lists()), default=0) + 1
            # Unique, as a merge that failed may have left its folder behind.
            version = f"rows-{number:05d}-{uuid.uuid4().hex[:12]}"
            merged.withColumn("folder", F.hex("chrom")).write.partitionBy("folder").parquet(os.path.join(self.root, version))
            folders |= {chrom: f"{version}/folder={chrom.encode().hex().upper()}" for chrom in touched}
            listed = self.spark.createDataFrame(sorted(folders.items()), "chrom string, folder string")
            listed.coalesce(1).write.parquet(self._list_path(number))
        return self.read() if folders else release_rows


def publish_annotation_db(db: DataFrame, path: str, bin_size: int = 1000,
                          partitions: int | None = None) -> tuple[str, str]:
    """Write a database partitioned by chromosome, sorted by start within each file.

    Range partitioning on ``(chrom, start)`` gives each task a contiguous
    slice, so files hold disjoint position ranges and Parquet min/max
    statistics prune lookups by position. A per-bin summary (row count, first
    start, last end) is written beside it. Returns ``(table_path, bins_path)``.
    """
    from varloom.operators.cohort import summarize_bins
    table_path = os.path.join(path, "table")
    bins_path = os.path.join(path, "bins")
    ranged = (db.repartitionByRange(partitions, "chrom", "start") if partitions
              else db.repartitionByRange("chrom", "start"))
    (ranged.sortWithinPartitions("chrom", "start", "end", "ref", "alt")
     .write.partitionBy("chrom").parquet(table_path))
    spark = db.sparkSession
    summarize_bins(spark.read.schema(db.schema).parquet(table_path), bin_size).write.parquet(bins_path)
    log.info("published %s with bin summary %s", table_path, bins_path)
    return table_path, bins_path
