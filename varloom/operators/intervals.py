"""Interval overlap joins by position binning.

Spark has no interval join: an equi-join on chromosome alone tests every pair
on a chromosome, and a join without an equality key becomes a nested loop.
Both sides are therefore exploded over the fixed-size bins they touch,
``sequence(start div B, end div B)``, and joined on ``(chrom, bin)`` plus the
overlap test. A pair that shares several bins is kept only in the bin holding
``greatest(left.start, right.start)``, the first shared base, so no
``distinct`` is needed and the result equals the plain overlap join for any
``B``. Long regions spread over many bins, which also splits hot regions
across tasks.

Intervals are 1-based and closed: two intervals overlap if they share a base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.plans.sizing import fits_broadcast

DEFAULT_BIN = 10_000


def _binned(df: DataFrame, start: str, end: str, bin_size: int) -> DataFrame:
    lo = F.floor(F.col(start) / bin_size).cast("long")
    hi = F.floor(F.greatest(F.col(start), F.col(end)) / bin_size).cast("long")
    return df.withColumn("_bin", F.explode(F.sequence(lo, hi)))


def overlap_pairs(left: DataFrame, right: DataFrame, bin_size: int = DEFAULT_BIN,
                  chrom: str = "chrom", start: str = "start", end: str = "end",
                  right_prefix: str = "r_", broadcast_right: bool | None = None) -> DataFrame:
    """Inner overlap join; right-side columns are renamed with ``right_prefix``.

    Both inputs have ``chrom, start, end``; the output has every left column
    and the prefixed right columns, one row per overlapping pair. The right
    side (usually a genome-bounded reference table) is broadcast when its
    checked size fits, so the left side is not shuffled; ``broadcast_right``
    forces the choice either way.
    """
    r = right.select(*[F.col(c).alias(right_prefix + c) for c in right.columns])
    rc, rs, re_ = right_prefix + chrom, right_prefix + start, right_prefix + end
    lb = _binned(left, start, end, bin_size)
    rb = _binned(r, rs, re_, bin_size).withColumnRenamed("_bin", "_rbin")
    if broadcast_right is None:
        broadcast_right = fits_broadcast(r)
    if broadcast_right:
        rb = F.broadcast(rb)
    cond = ((lb[chrom] == rb[rc]) & (lb["_bin"] == rb["_rbin"])
            & (lb[start] <= F.greatest(rb[rs], rb[re_])) & (rb[rs] <= F.greatest(lb[start], lb[end])))
    first_shared = F.floor(F.greatest(lb[start], rb[rs]) / bin_size).cast("long")
    pairs = lb.join(rb, cond & (first_shared == lb["_bin"]), "inner")
    return pairs.drop("_bin", "_rbin")


def plain_overlap_pairs(left: DataFrame, right: DataFrame, chrom: str = "chrom",
                        start: str = "start", end: str = "end",
                        right_prefix: str = "r_") -> DataFrame:
    """The same join written directly; only for checking the binned join on small data."""
    r = right.select(*[F.col(c).alias(right_prefix + c) for c in right.columns])
    cond = ((left[chrom] == r[right_prefix + chrom])
            & (left[start] <= F.greatest(r[right_prefix + start], r[right_prefix + end]))
            & (r[right_prefix + start] <= F.greatest(left[start], left[end])))
    return left.join(r, cond, "inner")


def overlap_by_locus(loci: DataFrame, right: DataFrame, values: dict[str, str],
                     bin_size: int = DEFAULT_BIN, chrom: str = "chrom", start: str = "start",
                     end: str = "end") -> DataFrame:
    """Per distinct locus with a match: sorted distinct arrays of right values.

    ``values`` maps an output column to a right column; nulls are not
    collected and an empty array becomes null.
    """
    pairs = overlap_pairs(loci, right.select(chrom, start, end, *set(values.values())),
                          bin_size, chrom, start, end)
    aggs = [F.array_sort(F.collect_set(F.col("r_" + src))).alias(out) for out, src in values.items()]
    per_locus = pairs.groupBy(chrom, start, end).agg(*aggs)
    return per_locus.select(
        chrom, start, end,
        *[F.when(F.size(out) > 0, F.col(out)).alias(out) for out in values])


def overlap_collect(left: DataFrame, right: DataFrame, values: dict[str, str],
                    bin_size: int = DEFAULT_BIN, chrom: str = "chrom", start: str = "start",
                    end: str = "end") -> DataFrame:
    """Left join returning, per left row, sorted distinct arrays of right values.

    Only the left side's distinct loci take part in the overlap join; the
    per-locus arrays are then joined back on the locus, so a left table with
    many rows per locus is joined once per locus.
    """
    loci = left.select(chrom, start, end).distinct()
    per_locus = overlap_by_locus(loci, right, values, bin_size, chrom, start, end)
    return left.join(per_locus, [chrom, start, end], "left")
