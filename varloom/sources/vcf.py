"""VCF sources: raw text files or a table of VCF data lines.

Sites keep the VCF's fixed fields and an array of parsed calls, so the schema
does not depend on the cohort and every per-sample test is a projection:

``line_no, chrom, pos, vid, ref, alts, qual, filter, info, format,
calls array<struct<sample_id, alleles array<int>, phased, raw>>``

Lines whose call count differs from the header's sample count are returned
separately as quarantine instead of failing the job or being silently padded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.alleles import canonical_chrom
from varloom.functions.genotypes import allele_numbers, is_phased
from varloom.sources.lines import numbered_lines
from varloom.sources.samples import samples_from_chrom_line


def sample_array(samples: Sequence[str]) -> Column:
    return F.array(*[F.lit(s) for s in samples])


def parsed_calls(calls: Column, samples: Sequence[str]) -> Column:
    """Raw call strings to ``struct(sample_id, alleles, phased, raw)`` in header order."""
    ids = sample_array(samples)
    return F.transform(calls, lambda c, i: F.struct(
        F.get(ids, i).alias("sample_id"),
        allele_numbers(c).alias("alleles"),
        is_phased(c).alias("phased"),
        c.alias("raw"),
    ))


def paired_calls(calls: Column, samples: Sequence[str]) -> Column:
    """Raw call strings to ``struct(sample_id, raw)`` in header order."""
    ids = sample_array(samples)
    return F.transform(calls, lambda c, i: F.struct(F.get(ids, i).alias("sample_id"),
                                                    c.alias("raw")))


def parse_records(records: DataFrame, samples: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Typed sites and quarantined lines from a table of VCF data lines.

    ``records`` has ``line_no, chrom, pos, vid, ref, alt, qual, filter, info,
    format`` and ``calls`` (raw strings). Returns ``(sites, quarantine)``.
    """
    n = len(samples)
    ok = F.coalesce(F.size("calls") == n, F.lit(False))
    sites = records.filter(ok).select(
        "line_no",
        canonical_chrom("chrom").alias("chrom"),
        F.col("pos").cast("long").alias("pos"),
        "vid", "ref",
        F.split("alt", ",", -1).alias("alts"),
        F.col("qual").cast("double").alias("qual"),
        "filter", "info", "format",
        parsed_calls(F.col("calls"), samples).alias("calls"),
    )
    quarantine = records.filter(~ok).select(
        "line_no", "chrom", "pos", "ref", "alt",
        F.size("calls").alias("n_calls"), F.lit(n).alias("n_samples"),
        F.lit("call count differs from the header's sample count").alias("reason"))
    return sites, quarantine


def records_from_text(lines: DataFrame) -> DataFrame:
    """VCF data lines of ``lines(line_no, text)`` split into the fixed fields and raw calls; ``#`` lines are dropped."""
    data = lines.filter(~F.col("text").startswith("#"))
    fields = F.split(F.regexp_replace("text", r"\r$", ""), "\t", -1)
    qual = F.get(fields, 5)
    return data.select(
        "line_no",
        F.get(fields, 0).alias("chrom"),
        F.get(fields, 1).try_cast("long").alias("pos"),
        F.get(fields, 2).alias("vid"),
        F.get(fields, 3).alias("ref"),
        F.get(fields, 4).alias("alt"),
        F.when(qual != ".", qual.try_cast("double")).alias("qual"),
        F.get(fields, 6).alias("filter"),
        F.get(fields, 7).alias("info"),
        F.get(fields, 8).alias("format"),
        F.slice(fields, 10, 1 << 30).alias("calls"),
    )


def read_vcf(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Load plain or gzipped VCF text; returns ``(sites, quarantine, samples)``.

    Only the ``#CHROM`` line reaches the driver. ``path`` may be a folder or a
    glob of several files with the same header (a cohort split by chromosome
    or region); ``line_no`` counts their lines in the order of the files.
    Gzip is not splittable, so each gzipped file is read by one task: give a
    large cohort as many files. The numbered lines are stored, so what follows
    is spread over all tasks.
    """
    lines = numbered_lines(spark, path)
    header = lines.filter(F.col("text").startswith("#CHROM")).select("text").distinct().limit(2).collect()
    if not header:
        raise ValueError(f"no #CHROM header line in {path}")
    if len(header) > 1:
        raise ValueError(f"the files of {path} list different samples, or the same in another order")
    samples = samples_from_chrom_line(header[0][0])
    sites, quarantine = parse_records(records_from_text(lines), samples)
    return sites, quarantine, samples


def header_lines(header: DataFrame) -> DataFrame:
    """``##`` meta lines of a header table in line order."""
    return header.filter(F.col("text").startswith("##")).select("line_no", "text")
