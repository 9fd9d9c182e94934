"""The annotator's input list: one allele per text line, with free fields after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import canonical_chrom

# Chromosome, start, end, reference and observed allele, then whatever follows.
LINE = r"(?s)^(\S+)\s+(\d+)\s+(\d+)\s+(\S+)\s+(\S+)(?:\s+(.*))?$"


def read_variant_list(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(variants, rejected)`` from ``lines(line_no, text)``.

    ``others`` holds the fields after the observed allele, split on tabs, so
    notes keep their spaces. Lines that do not start with the five fields, or
    whose positions are no whole numbers, are returned as they are in
    ``rejected``.
    """
    text = F.regexp_replace("text", r"\r+$", "")

    def part(number: int):
        return F.regexp_extract(text, LINE, number)

    start, end = part(2).try_cast("long"), part(3).try_cast("long")
    fits = F.coalesce(text.rlike(LINE) & start.isNotNull() & end.isNotNull(), F.lit(False))
    rest = part(6)
    variants = lines.filter(fits).select(
        "line_no", canonical_chrom(part(1)).alias("chrom"), start.alias("start"), end.alias("end"),
        F.upper(part(4)).alias("ref"), F.upper(part(5)).alias("obs"),
        F.when(rest == "", F.array().cast("array<string>")).otherwise(F.split(rest, "\t")).alias("others"))
    return variants, lines.filter(~fits).select("line_no", "text")
