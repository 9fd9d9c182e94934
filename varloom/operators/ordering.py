"""Global ordering with consecutive ranks, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by ``orderBy``, checkpointed
so the partitioning is fixed, and each row's rank is its partition's offset
(from a per-partition count, one small row per partition) plus its position
inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.session import reliable_checkpoint


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
                checkpoint: bool = True) -> DataFrame:
    """Add ``rank`` (1, 2, ...) in the total order ``order``; returns rows in that order."""
    ordered = df.orderBy(*order)
    ordered = ordered.select("*", F.spark_partition_id().alias("_pid"),
                             F.monotonically_increasing_id().alias("_mid"))
    if checkpoint:
        ordered = reliable_checkpoint(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranked.select("*", (F.col("_offset") + within + 1).alias(rank_col))
            .drop("_pid", "_mid", "_offset"))


def sort_by_locus(df: DataFrame, chrom: str = "chrom", start: str = "start",
                  ref: str = "ref", alt: str = "obs", tie: str | None = "row_no") -> DataFrame:
    """Order by chromosome as text (byte order), start as a number, then alleles."""
    order = [F.col(chrom), F.col(start).cast("long"), F.col(ref), F.col(alt)]
    if tie:
        order.append(F.col(tie))
    return global_rank(df, order)


def restore_order(df: DataFrame, ordinal: str = "row_no") -> DataFrame:
    """Put rows back in input order by their ordinal, with consecutive ranks."""
    return global_rank(df, [F.col(ordinal)])
