"""Annotation databases: hit files, clinical releases, region tracks, site lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import (IDENTITY, canonical_chrom, mark_invalid_single_bases,
                                       normalized_allele)
from varloom.functions.values import info_tag, null_if_empty
from varloom.operators.reshape import split_alleles

# INFO tags of a clinical-significance VCF, in output order.
CLINVAR_TAGS = ("ALLELEID", "CLNDN", "CLNDISDB", "CLNREVSTAT", "CLNSIG")
# File-name endings of hit files that are not hits: filtered leftovers and logs.
NON_HIT_SUFFIXES = ("_filtered", ".log")


# ------------------------------------------------------------------ hits

def read_hits(hits: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Hit lines as a typed long table, skipping ``_filtered`` and ``.log`` files.

    The database name is the line's own ``db`` field; an empty value is null.
    """
    keep = F.lit(True)
    for suffix in NON_HIT_SUFFIXES:
        keep = keep & ~F.col(source_col).endswith(suffix)
    return hits.filter(keep).select(
        "line_no", "db", null_if_empty("value").alias("value"),
        "chrom", F.col("start").cast("long").alias("start"),
        F.col("end").cast("long").alias("end"), "ref", "obs")


def dedupe_hits(hits: DataFrame, order_col: str = "line_no",
                keys: Sequence[str] = ("db", "chrom", "start", "end", "ref", "obs")) -> DataFrame:
    """The last hit (largest ``order_col``) wins for each database and identity.

    ``max_by`` over a struct is a hash aggregate with partial aggregation, so
    repeated keys collapse before the shuffle.
    """
    keys = list(keys)
    return (hits.groupBy(*keys)
            .agg(F.max_by(F.struct(order_col, "value"), F.col(order_col)).alias("_w"))
            .select(*keys, F.col(f"_w.{order_col}").alias(order_col), F.col("_w.value").alias("value")))


# --------------------------------------------------------- clinical releases

def build_clinvar_db(records: DataFrame) -> DataFrame:
    """One row per (line, ALT) of clinical records: normalised identity plus five tags."""
    alleles = split_alleles(records, keep=("line_no", "release", "chrom", "pos", "ref", "info"))
    n = normalized_allele(F.col("pos"), F.col("ref"), F.col("alt"))
    return alleles.select(
        "line_no", "release", canonical_chrom("chrom").alias("chrom"),
        n["start"].alias("start"), n["end"].alias("end"), n["ref"].alias("ref"),
        n["alt"].alias("alt"),
        *[info_tag("info", t).alias(f"cln{t.lower().removeprefix('cln')}") for t in CLINVAR_TAGS])


def latest_release(db: DataFrame, keys: Sequence[str] = tuple(IDENTITY),
                   release: str = "release", order: str = "line_no") -> DataFrame:
    """For each identity the row of the newest release; ties go to the larger line."""
    keys = list(keys)
    value_cols = [c for c in db.columns if c not in keys]
    winner = F.max_by(F.struct(*value_cols), F.struct(F.col(release), F.col(order)))
    return db.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def upsert_clinvar_releases(current: DataFrame | None, releases: DataFrame) -> DataFrame:
    """Merge release rows into the stored database; the newest release of each allele wins.

    ``current`` is the stored table (or None for the first load) with the same
    columns as ``build_clinvar_db``'s output. Because the winner is a maximum
    over ``(release, line_no)``, merging the same release again changes nothing.
    """
    incoming = latest_release(releases)
    if current is None:
        return incoming
    return latest_release(current.unionByName(incoming.select(*current.columns)))


# ------------------------------------------------------------- region tracks

def read_regions(regions: DataFrame, zero_based: bool = True, name_col: str = "name") -> DataFrame:
    """BED rows as 1-based closed intervals; names lose surrounding white space."""
    shift = 1 if zero_based else 0
    cols = [c for c in regions.columns if c not in ("chrom", "start", "end", name_col)]
    return regions.select(
        *[c for c in cols if c == "track"],
        canonical_chrom("chrom").alias("chrom"),
        (F.col("start").cast("long") + shift).alias("start"),
        F.col("end").cast("long").alias("end"),
        F.trim(F.col(name_col)).alias("name"),
        *[c for c in cols if c != "track"])


# ----------------------------------------------------------------- site list

def import_site_list(lines: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Six-field site lines as typed rows; ``(sites, short_lines)``.

    ``#`` lines are skipped and a trailing CR or LF removed. A line with fewer
    than six tab-separated fields is returned in ``short_lines`` instead.
    """
    clean = F.regexp_replace(F.col(text), r"[\r\n]+$", "")
    body = lines.filter(~F.col(text).startswith("#")).select("line_no", clean.alias("_t"))
    fields = F.split("_t", "\t", -1)
    with_f = body.select("line_no", "_t", fields.alias("_f"))
    ok = F.size("_f") >= 6
    sites = with_f.filter(ok).select(
        "line_no", F.get("_f", 0).alias("chrom"), F.get("_f", 1).try_cast("long").alias("pos"),
        F.get("_f", 2).alias("id"), F.get("_f", 3).alias("ref"), F.get("_f", 4).alias("alt"),
        F.get("_f", 5).alias("score"))
    short = with_f.filter(~ok).select("line_no", F.col("_t").alias("text"),
                                      F.size("_f").alias("n_fields"))
    return sites, short


def site_variant_list(sites: DataFrame) -> DataFrame:
    """Site rows to variant-list rows: one per ALT (``.`` skipped), normalised, with score."""
    alleles = split_alleles(sites, keep=("line_no", "chrom", "pos", "ref", "score"))
    ref, alt = mark_invalid_single_bases(F.upper("ref"), F.upper("alt"))
    marked = alleles.filter(F.col("alt") != ".").select(
        "line_no", "chrom", "pos", "score", ref.alias("ref"), alt.alias("alt"))
    n = normalized_allele(F.col("pos"), F.col("ref"), F.col("alt"), upper=False)
    return marked.select("line_no", "chrom", n["start"].alias("start"), n["end"].alias("end"),
                         n["ref"].alias("ref"), n["alt"].alias("alt"), "score")
