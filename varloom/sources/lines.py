"""Lines of text files with their true numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.session import fresh_path


def _decoded(name: Column) -> Column:
    """A name as Spark's file columns give it, where characters are encoded as in an address."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def file_name() -> Column:
    """Name of the file that a row was read from."""
    return _decoded(F.col("_metadata.file_name"))


def numbered_lines(spark: SparkSession, path: str | Sequence[str], skip_endings: Sequence[str] = (),
                   parts: bool = False) -> DataFrame:
    """``(source_file, file_line, line_no, text)`` for every line of the files under ``path``.

    ``file_line`` counts the lines of each file from 1, ``line_no`` those of
    all files in the order of their paths. Spark reads files in blocks, in an
    order that depends on their sizes and on the cluster. The lines are
    therefore stored once with their block and their place in it; a count of
    lines per block then gives the numbers. Files whose names end in one of
    ``skip_endings`` are not read. With ``parts``, the files of a folder are one
    text in the order of their names, and ``source_file`` is the folder's name.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    for ending in skip_endings:
        text = text.filter(~F.col("_metadata.file_name").endswith(ending))
    stored = fresh_path(spark, "lines")
    path_parts = F.split("_metadata.file_path", "/")
    text.select(F.col("value").alias("text"), _decoded(F.element_at(path_parts, -2 if parts else -1)).alias("source_file"),
                F.array_join(F.slice(path_parts, 1, F.size(path_parts) - int(parts)), "/").alias("whole"),
                F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("place")).write.parquet(stored)
    lines = spark.read.parquet(stored)
    blocks = lines.groupBy("whole", "file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("whole").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block that Spark reads at once, so the table is small.
    offsets = blocks.select("file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                            F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("before_in_file"))
    place = F.col("place") - F.col("first") + 1
    return lines.join(F.broadcast(offsets), ["file", "block"]).select(
        "source_file", (F.col("before_in_file") + place).alias("file_line"), (F.col("before") + place).alias("line_no"), "text")
