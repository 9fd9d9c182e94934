"""Annotation joins: exact identity, region overlap, panels, scores, hit tables.

Every annotation is a left join that returns exactly one row per input row:
allele databases are reduced to one row per identity first (the latest hit
or release wins), and region matches are aggregated per locus into sorted,
distinct arrays before joining back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import EMPTY_ALLELE, IDENTITY, REPORT_IDENTITY, canonical_chrom
from varloom.operators.intervals import DEFAULT_BIN, overlap_collect, overlap_pairs
from varloom.plans.sizing import broadcast_limit, fits_broadcast

# Bits of one bitmap row.
BITMAP_BITS = 32768
# Region tracks that are not gene panels.
NON_PANEL_TRACKS = ("conserved_elements", "segmental_dups")
# Region tracks that are gene panels, in report order.
GENE_PANELS = ("epilepsy_genes", "intellectual_disability_genes", "cerebral_palsy_genes", "cortical_malformation_genes",
               "steroid_genes", "asd_burden_panel", "asd_large_panel")


def with_bases(regions: DataFrame) -> DataFrame:
    """Regions that hold a base; an empty one overlaps nothing."""
    return regions.filter(F.col("start") <= F.col("end"))


def annotate_exact(variants: DataFrame, db: DataFrame, cols: Sequence[str],
                   on: Sequence[str] = tuple(IDENTITY), db_on: Sequence[str] | None = None
                   ) -> DataFrame:
    """Equi-join on allele identity; ``db`` must hold one row per identity.

    ``db_on`` names the database's identity columns when they differ (for
    example ``obs`` for the alternate allele of a hit table).
    """
    db_on = list(db_on or on)
    right = db.select(*[F.col(d).alias(v) for d, v in zip(db_on, on)], *cols)
    return variants.join(right, list(on), "left")


def _bit(columns: Sequence[str], bits: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(bits))


def seen_hits(hits: DataFrame, alleles: DataFrame) -> DataFrame:
    """``hits`` without nearly all those whose identity is not among ``alleles``; none of the others is lost.

    A hit database can be far larger than the cohort. Each allele sets one bit
    of a bitmap, and a hit stays if its bit is set, so that only hits that may
    be wanted are shuffled. The bitmap takes two bytes for each allele and
    never more than the broadcast limit. Small databases are left as they are.
    """
    if fits_broadcast(hits):
        return hits
    bits = min(alleles.count() * 16 + BITMAP_BITS, broadcast_limit(hits) * 8) // BITMAP_BITS * BITMAP_BITS
    at = _bit(IDENTITY, bits)
    bitmaps = alleles.groupBy(F.floor(at / BITMAP_BITS).alias("_part")).agg(F.bitmap_construct_agg(at % BITMAP_BITS).alias("_bits"))
    place = _bit(REPORT_IDENTITY, bits)
    byte = F.substring("_bits", (F.col("_place") / 8).cast("int") + 1, F.lit(1))
    marked = hits.withColumns({"_part": F.floor(place / BITMAP_BITS), "_place": (place % BITMAP_BITS).cast("int")})
    seen = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("_place") % 8) == 1
    return marked.join(F.broadcast(bitmaps), "_part").filter(seen).select(*hits.columns)


def latest_hit_values(hits: DataFrame, db_name: str, value_name: str | None = None) -> DataFrame:
    """One row per identity of database ``db_name``: the value of its last line."""
    last = hits.filter(F.col("db") == db_name).groupBy(*REPORT_IDENTITY).agg(F.max_by("value", "line_no").alias(value_name or db_name))
    return last.withColumnRenamed("obs", "alt")


def annotate_hits(variants: DataFrame, hits: DataFrame, db_name: str,
                  value_name: str = "value") -> DataFrame:
    """Attach the last hit value of one database by identity (alternate allele = ``obs``)."""
    return annotate_exact(variants, latest_hit_values(seen_hits(hits, variants), db_name, value_name), [value_name])


def _bases_touched(alleles: DataFrame) -> DataFrame:
    """``first`` and ``last`` base of each allele: an insertion touches its start; none is left where the end precedes the start."""
    last = F.when(F.col("ref") == EMPTY_ALLELE, F.col("start")).otherwise(F.col("end"))
    return alleles.select("chrom", F.col("start").alias("first"), last.alias("last"), F.struct(*alleles.columns).alias("row")).filter("first <= last")


def records_at(positions: DataFrame, database: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Pairs ``(position, record)`` of rows that share a base, whatever their alleles.

    Both tables have ``chrom, start, end`` and ``ref``. ``database`` is laid
    out by chromosome and start: only the chromosomes of the positions are
    read, and of those only the files and row groups with starts up to the last position.
    """
    wanted = _bases_touched(positions)
    # One row per chromosome.
    reach = wanted.groupBy("chrom").agg(F.max("last").alias("last")).collect()
    near = reduce(or_, ((F.col("chrom") == row["chrom"]) & (F.col("start") <= row["last"]) for row in reach), F.lit(False))
    sides = [side.withColumnsRenamed({"first": "start", "last": "end"}) for side in (_bases_touched(database.filter(near)), wanted)]
    return overlap_pairs(*sides, bin_size).select(F.col("r_row").alias("position"), F.col("row").alias("record"))


def annotate_regions(variants: DataFrame, regions: DataFrame, track: str | None = None,
                     out: str = "names", value: str = "name",
                     bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Sorted distinct names of overlapping regions (of one track when given); null if none."""
    r = regions if track is None else regions.filter(F.col("track") == track)
    return overlap_collect(variants, with_bases(r), {out: value}, bin_size)


def annotate_panels(variants: DataFrame, regions: DataFrame, panels: Sequence[str] | None = None,
                    out: str = "panels", bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Sorted distinct names of the gene panels whose regions a variant overlaps.

    All panels go through one overlap join: the panel regions are a union
    labelled by ``track``, and the labels are collected per locus.
    """
    if panels is None:
        r = regions.filter(~F.col("track").isin(list(NON_PANEL_TRACKS)))
    else:
        r = regions.filter(F.col("track").isin(list(panels)))
    return overlap_collect(variants, with_bases(r), {out: "track"}, bin_size)


def annotate_panel_flags(variants: DataFrame, regions: DataFrame, panels: Sequence[str],
                         bin_size: int = DEFAULT_BIN) -> DataFrame:
    """One column per panel holding the panel name where the variant overlaps it, else null."""
    marked = annotate_panels(variants, regions, panels, "_panels", bin_size)
    return marked.select(
        *variants.columns,
        *[F.when(F.array_contains("_panels", p), F.lit(p)).alias(p) for p in panels])


def annotate_region_scores(variants: DataFrame, scores: DataFrame,
                           cols: dict[str, str], bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Sorted distinct values of chosen columns of overlapping score regions.

    ``cols`` maps output names to score-table columns; nulls are not collected.
    """
    s = scores.withColumn("chrom", canonical_chrom("chrom"))
    return overlap_collect(variants, s, cols, bin_size)


def combine_hits(variants: DataFrame, hits: DataFrame, dbs: Sequence[str],
                 missing: str = "", distinct_input: bool = False) -> DataFrame:
    """One row per distinct identity with a column per database, in sorted name order.

    One aggregate by identity finds the last line of every database, so hits
    are shuffled once, in the way that the join to the distinct identities needs. An unmatched database gives ``missing``;
    a matching line without a value gives null.
    """
    dbs = sorted(dbs)
    ids = variants.select(*IDENTITY)
    ids = ids if distinct_input else ids.distinct()
    lasts = [F.max_by(F.struct("value"), F.when(F.col("db") == db, F.col("line_no"))).alias(db) for db in dbs]
    wide = (seen_hits(hits.filter(F.col("db").isin(dbs)), ids).groupBy(*REPORT_IDENTITY).agg(*lasts)
            .withColumnRenamed("obs", "alt"))
    joined = ids.join(wide, IDENTITY, "left")
    return joined.select(*IDENTITY, *[
        F.when(F.col(f"`{d}`").isNull(), F.lit(missing)).otherwise(F.col(f"`{d}`")["value"]).alias(d) for d in dbs])


def identity_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def reconcile_tables(a: DataFrame, b: DataFrame, keys: Sequence[str],
                     names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Row counts, distinct keys and keys missing from the other side, per side.

    One full outer join of the two per-key counts, then one aggregate: the
    output has one row per side.
    """
    keys = list(keys)
    ca = identity_counts(a, keys).withColumnRenamed("_n", "_na")
    cb = identity_counts(b, keys).withColumnRenamed("_n", "_nb")
    both = ca.join(cb, keys, "full_outer")
    s = both.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).alias("a_rows"),
        F.count("_na").alias("a_keys"),
        F.count(F.when(F.col("_na").isNotNull() & F.col("_nb").isNull(), 1)).alias("a_unmatched"),
        F.coalesce(F.sum("_nb"), F.lit(0)).alias("b_rows"),
        F.count("_nb").alias("b_keys"),
        F.count(F.when(F.col("_nb").isNotNull() & F.col("_na").isNull(), 1)).alias("b_unmatched"),
    )
    side = F.explode(F.array(
        F.struct(F.lit(names[0]).alias("side"), F.col("a_rows").alias("n_rows"),
                 F.col("a_keys").alias("n_keys"), F.col("a_unmatched").alias("n_unmatched")),
        F.struct(F.lit(names[1]).alias("side"), F.col("b_rows").alias("n_rows"),
                 F.col("b_keys").alias("n_keys"), F.col("b_unmatched").alias("n_unmatched"))))
    return s.select(side.alias("s")).select(
        "s.side", F.col("s.n_rows").cast("long").alias("n_rows"),
        F.col("s.n_keys").cast("long").alias("n_keys"),
        F.col("s.n_unmatched").cast("long").alias("n_unmatched"))


def merge_annotation_tables(report: DataFrame, annotations: DataFrame,
                            keys: Sequence[str], cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Join a report with an annotation table by identity instead of row order.

    ``annotations`` must hold one row per identity, so report rows never
    multiply. Returns ``(merged, reconcile counts)``.
    """
    merged = report.join(annotations.select(*keys, *cols), list(keys), "left")
    counts = reconcile_tables(report, annotations, keys, ("report", "annotations"))
    return merged, counts
