"""Folders of text files: hit files, BED tracks and combined reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.alleles import canonical_chrom
from varloom.functions.values import null_if_empty
from varloom.sources.databases import NON_HIT_SUFFIXES
from varloom.sources.lines import file_name, numbered_lines

MISSING_TEXT = "."
HIT_FIELDS = ("db", "value", "chrom", "start", "end", "ref", "obs")

# Report columns by the names that a header may give them.
REPORT_NAMES = {
    "chrom": ("chr",), "start": ("start",), "end": ("end",), "ref": ("ref",), "obs": ("obs",),
    "func": ("Func.refGene", "Func.gene"), "gene": ("Gene.refGene", "Gene.gene"),
    **{name: (name,) for name in (
        "gene_detail", "exonic_func", "aa_change", "conserved", "segdup", "esp6500siv2_all", "g1000_2015aug_all", "exac03",
        "gnomad211_exome", "gnomad312_genome", "gnomad30_genome", "avsnp151", "clnalleleid", "clndn", "clndisdb", "clnrevstat",
        "clnsig", "panels", "pli")},
    "vcf_chrom": ("#CHROM",), "vcf_pos": ("POS",), "vcf_id": ("ID",), "vcf_ref": ("REF",), "vcf_alt": ("ALT",),
    "qual": ("QUAL",), "filter": ("FILTER",), "info": ("INFO",), "format": ("FORMAT",)}
ANNOTATIONS = tuple(REPORT_NAMES)[5:tuple(REPORT_NAMES).index("vcf_chrom")]
WHOLE_NUMBERS = ("start", "end", "vcf_pos")


def _checked(fields: Column, fits: Column, what: str) -> Column:
    """``fields`` of a line, or an error that names the line's file."""
    message = F.concat(F.lit(f"malformed {what} in "), F.col("source_file"), F.lit(", line "), F.col("file_line").cast("string"))
    return F.when(fits, fields).otherwise(F.raise_error(message))


def read_hit_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Per-database hit files as ``(source_file, file_line, db, value, chrom, start, end, ref, obs)``.

    A line has seven fields parted by tabs; any other is an error. An empty
    value is null. Leftovers of filtering and logs beside the files are not read.
    """
    lines = numbered_lines(spark, path, NON_HIT_SUFFIXES)
    fields = F.split("text", "\t", -1)
    split = lines.select("source_file", "file_line", _checked(fields, F.size(fields) == len(HIT_FIELDS), "hit").alias("fields"))
    named = {name: F.get("fields", F.lit(at)) for at, name in enumerate(HIT_FIELDS)}
    named |= {"value": null_if_empty(named["value"]), "start": named["start"].cast("long"), "end": named["end"].cast("long")}
    return split.select("source_file", "file_line", *(column.alias(name) for name, column in named.items()))


def read_bed_files(spark: SparkSession, path: str | Sequence[str], ending: str = ".bed") -> DataFrame:
    """BED files as 1-based closed regions: ``(track, chrom, start, end, name, score)``.

    A file holds one track, named as the file is without ``ending``. Lines may
    have three to five fields and more; a missing one and ``.`` are null.
    Comments and ``track`` or ``browser`` lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", file_name().alias("file"))
    rows = lines.filter(~F.col("value").rlike(r"^(#|(track|browser)(\s|$)|\s*$)"))
    fields = F.split(F.regexp_replace("value", r"\r$", ""), "\t", -1)

    def given(text: Column) -> Column:
        return F.when(text != MISSING_TEXT, text)

    return rows.withColumn("fields", fields).select(
        F.regexp_replace("file", ending.replace(".", r"\.") + "$", "").alias("track"),
        canonical_chrom(F.get("fields", F.lit(0))).alias("chrom"), (F.get("fields", F.lit(1)).cast("long") + 1).alias("start"),
        F.get("fields", F.lit(2)).cast("long").alias("end"),
        given(F.regexp_replace(F.get("fields", F.lit(3)), r"^\s+|\s+$", "")).alias("name"),
        given(F.get("fields", F.lit(4))).cast("double").alias("score"))


def read_report_files(spark: SparkSession, path: str | Sequence[str], samples: Sequence[str] | None = None) -> DataFrame:
    """Combined reports as rows with typed annotations, VCF fields, ``calls`` and ``variant_key``.

    Each file's own header says where its columns stand. The columns between
    ``FORMAT`` and the last one, which holds the key, are samples; ``calls``
    lists ``(sample_id, raw)`` by sample, all of them or the ``samples`` asked
    for. A file that lacks one of those, or a line wider or narrower than its
    header, is an error.
    """
    lines = numbered_lines(spark, path).withColumn("fields", F.split(F.regexp_replace("text", r"\r$", ""), "\t", -1))
    names = F.col("fields")
    first_sample = F.array_position(names, "FORMAT").cast("int")
    of_samples = F.transform(F.slice(names, first_sample + 1, F.size(names) - first_sample - 1),
                             lambda name, at: F.struct(name.alias("sample_id"), (at + first_sample).alias("at")))
    # A column that a header lacks has place 0 and gives nulls.
    places = F.struct(*(sum(F.array_position(names, name) for name in known).cast("int").alias(column)
                        for column, known in REPORT_NAMES.items()))
    # One row per file.
    headers = lines.filter("file_line = 1").select(
        "source_file", F.size(names).alias("width"), places.alias("places"), F.sort_array(of_samples).alias("samples"))
    if samples is not None:
        wanted = F.array(*map(F.lit, samples))
        missing = F.array_except(wanted, F.transform("samples", lambda sample: sample["sample_id"]))
        kept = F.filter("samples", lambda sample: F.array_contains(wanted, sample["sample_id"]))
        headers = headers.withColumn("samples", F.when(F.size(missing) == 0, kept).otherwise(F.raise_error(F.concat(
            F.col("source_file"), F.lit(" has no column for "), F.array_join(missing, ", ")))))
    rows = (lines.filter("file_line > 1").join(F.broadcast(headers), "source_file")
            .withColumn("fields", _checked(names, F.size(names) == F.col("width"), "report line")))

    def column(name: str) -> Column:
        text = F.get("fields", F.col("places")[name] - 1)
        if name in ANNOTATIONS:
            text = F.when(~text.isin("", MISSING_TEXT), text)
        elif name == "qual":
            text = F.when(text != MISSING_TEXT, text).cast("double")
        elif name in WHOLE_NUMBERS:
            text = text.cast("long")
        return text.alias(name)

    calls = F.transform("samples", lambda sample: F.struct(sample["sample_id"].alias("sample_id"), F.get("fields", sample["at"]).alias("raw")))
    return rows.select(*map(column, REPORT_NAMES), calls.alias("calls"), F.get("fields", F.col("width") - 1).alias("variant_key"))
