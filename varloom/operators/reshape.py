"""Projections and reshaping: alleles, keys, sample selection, long forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import (canonical_chrom, is_skippable_alt,
                                       mark_invalid_single_bases, normalized_allele,
                                       variant_key)
from varloom.functions.genotypes import call_state, has_nonref_allele, state_class
from varloom.sources.samples import sample_index, sample_indices
from varloom.sources.vcf import paired_calls


def split_alleles(records: DataFrame, all_alleles: bool = True, alt: str = "alt",
                  keep: Sequence[str] = ("line_no", "chrom", "pos", "ref")) -> DataFrame:
    """One row per element of the comma-split ALT text, with its 1-based ``alt_index``.

    ``.``, ``*`` and symbolic values are kept here; later steps decide. With
    ``all_alleles=False`` only the first ALT is kept.
    """
    exploded = records.select(*keep, F.posexplode(F.split(F.col(alt), ",", -1)).alias("_i", "_alt"))
    if not all_alleles:
        exploded = exploded.filter(F.col("_i") == 0)
    return exploded.select(*keep[:1], (F.col("_i") + 1).cast("int").alias("alt_index"),
                           *keep[1:], F.col("_alt").alias("alt"))


def clean_alleles(alleles: DataFrame) -> DataFrame:
    """Upper-case alleles, drop ALT ``.``, and mark invalid bases in one-base changes."""
    up_ref, up_alt = F.upper(F.col("ref")), F.upper(F.col("alt"))
    ref, alt = mark_invalid_single_bases(up_ref, up_alt)
    return (alleles.filter(F.col("alt") != ".")
            .withColumn("ref", ref).withColumn("alt", alt))


def normalize_alleles(alleles: DataFrame, pos: str = "pos") -> DataFrame:
    """Start/end form for concrete alleles; ``.``, ``*`` and symbolic ALTs are skipped."""
    n = normalized_allele(F.col(pos), F.col("ref"), F.col("alt"))
    cols = [c for c in alleles.columns if c not in (pos, "ref", "alt", "chrom")]
    return (alleles.filter(~is_skippable_alt("alt"))
            .select(*cols[:2], canonical_chrom("chrom").alias("chrom"),
                    n["start"].alias("start"), n["end"].alias("end"),
                    n["ref"].alias("ref"), n["alt"].alias("alt"), *cols[2:]))


def vcf_alleles(records: DataFrame) -> DataFrame:
    """Normalised alleles ``(line_no, alt_index, chrom, start, end, ref, alt)`` of VCF lines."""
    return normalize_alleles(split_alleles(records))


def add_variant_key(df: DataFrame, chrom: str = "chrom", start: str = "start",
                    ref: str = "ref", alt: str = "obs", name: str = "variant_key") -> DataFrame:
    """Adds ``chrom-start-ref-alt`` (chromosome without ``chr``)."""
    return df.withColumn(name, variant_key(chrom, start, ref, alt))


def read_report(report: DataFrame, samples: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Pair each raw call with its sample id; rows with a wrong call count are rejected.

    Returns ``(report, rejected)``.
    """
    ok = F.coalesce(F.size("calls") == len(samples), F.lit(False))
    good = report.filter(ok).withColumn("calls", paired_calls(F.col("calls"), samples))
    return good, report.filter(~ok)


def select_samples(df: DataFrame, samples: Sequence[str], keep: Sequence[str] | None = None,
                   calls: str = "calls") -> DataFrame:
    """Keep only the listed samples' calls, in the given order (all when ``keep`` is None)."""
    if keep is None:
        return df
    idx = sample_indices(samples, keep)
    return df.withColumn(calls, F.array(*[F.get(F.col(calls), i) for i in idx]))


def _long_calls(df: DataFrame, samples: Sequence[str], key: str = "row_no",
                extra: Sequence[str] = ()) -> DataFrame:
    ids = F.array(*[F.lit(s) for s in samples])
    return df.select(key, "alt_index", *extra,
                     F.posexplode("calls").alias("_i", "call")).select(
        key, "alt_index", *extra, F.get(ids, F.col("_i")).alias("sample_id"), "call")


def classify_genotypes(df: DataFrame, samples: Sequence[str], key: str = "row_no") -> DataFrame:
    """One row per (row, sample): dosage and class absent, het, hom or carrier."""
    long = _long_calls(df, samples, key)
    st = call_state(F.col("call"), F.col("alt_index"))
    return long.select(key, "sample_id", st["dosage"].cast("int").alias("dosage"),
                       state_class(st).alias("class"))


def split_by_sample(df: DataFrame, samples: Sequence[str], keep_refs: bool = False,
                    key: str = "row_no", extra: Sequence[str] = ()) -> DataFrame:
    """One row per variant and carrying sample; absent calls dropped unless ``keep_refs``."""
    long = _long_calls(df, samples, key, extra)
    if not keep_refs:
        long = long.filter(call_state(F.col("call"), F.col("alt_index"))["dosage"] > 0)
    return long.drop("alt_index")


def extract_sample(records: DataFrame, samples: Sequence[str], sample: str) -> DataFrame:
    """One sample's call on lines where its genotype has an allele above 0."""
    call = F.get(F.col("calls"), sample_index(samples, sample))
    return (records.select("*", call.alias("call"))
            .filter(F.coalesce(has_nonref_allele(F.col("call")), F.lit(False))))


# A cDNA substitution such as c.A123G, ending at ':', ',' or the end of the text.
CDNA_SUBSTITUTION = r"c\.([ACGT])([0-9]+)([ACGT])(?=[:,]|$)"


def cdna_to_hgvs(df: DataFrame, col: str = "aa_change") -> DataFrame:
    """Rewrite ``c.A123G`` to ``c.123A>G``; indels and other notations are unchanged."""
    return df.withColumn(col, F.regexp_replace(F.col(col), CDNA_SUBSTITUTION, "c.$2$1>$3"))
