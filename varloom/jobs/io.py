"""Runnable source and sink jobs.

Sinks write into a fresh folder under the session's checkpoint folder and
return the table read back from it, so the result is exactly what was
written.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.alleles import IDENTITY
from varloom.functions.genotypes import has_nonref_allele
from varloom.jobs import sql_fragments as q
from varloom.jobs.common import REPORT_ROW_COLS, report_and_samples, table
from varloom.operators import filters as flt
from varloom.operators import annotate, ordering, reshape
from varloom.plans.layouts import arrange_report as arrange
from varloom.session import fresh_path, reliable_checkpoint
from varloom.sinks import tables as sinks
from varloom.sources import databases as dbs
from varloom.sources.lines import numbered_lines
from varloom.sources.samples import FIXED_VCF_FIELDS, header_samples, sample_index
from varloom.sources.variant_list import read_variant_list
from varloom.sources.vcf import parse_records

log = logging.getLogger(__name__)

SITE_COLS = ["line_no", "chrom", "pos", "ref", "alts", "qual", "filter", "info", "format", "calls"]


def load_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse VCF lines into typed sites; lines with a wrong call count go to quarantine.

    Both tables are written (sites and quarantine in their own folders) and
    the written sites are returned.
    """
    samples = header_samples(table(spark, data_dir, "vcf_header"))
    sites, quarantine = parse_records(table(spark, data_dir, "vcf_records"), samples)
    sites_path = fresh_path(spark, "vcf_sites")
    quarantine_path = fresh_path(spark, "vcf_quarantine")
    sites.select(*SITE_COLS).write.parquet(sites_path)
    quarantine.write.parquet(quarantine_path)
    log.info("sites written to %s, quarantine to %s", sites_path, quarantine_path)
    return spark.read.parquet(sites_path)


def write_report(spark: SparkSession, data_dir: str, fmt: str = "tsv") -> DataFrame:
    """Best candidates written as a headed TSV with ``.`` for missing values, read back."""
    report = flt.best_candidates(table(spark, data_dir, "variant_report"))
    cols = REPORT_ROW_COLS + ["func", "exonic_func", "clnsig", "filter"]
    out = reshape.add_variant_key(report.select(*cols))
    path = fresh_path(spark, "report")
    sinks.write_report(out, path, fmt=fmt)
    schema = ("row_no long, chrom string, start long, `end` long, ref string, obs string, "
              "gene string, func string, exonic_func string, clnsig string, filter string, "
              "variant_key string")
    return sinks.read_written_report(spark, path, schema, fmt)


def write_per_sample_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One carrier report per sample, written partitioned by ``sample_id`` and read back."""
    df, samples = report_and_samples(spark, data_dir)
    long = reshape.split_by_sample(df, samples, extra=("chrom", "start", "end", "ref", "obs", "gene"))
    path = fresh_path(spark, "per_sample")
    sinks.write_per_sample(long, path)
    # The schema is given, or ids made of digits would come back as numbers.
    back = spark.read.schema(long.schema).parquet(path)
    return back.select("sample_id", "row_no", "chrom", "start", "end", "ref", "obs", "gene", "call")


def sample_vcf_lines(header: DataFrame, records: DataFrame, samples, sample: str) -> DataFrame:
    """``(seq, text)`` lines of one sample's VCF: meta lines, #CHROM line, carrier lines."""
    idx = sample_index(samples, sample)
    meta = header.filter(F.col("text").startswith("##")).select(
        F.lit(0).alias("_part"), F.col("line_no").cast("long").alias("_ord"), "text")
    chrom_line = header.filter(F.col("text").startswith("#CHROM")).select(
        F.lit(1).alias("_part"), F.col("line_no").cast("long").alias("_ord"),
        F.concat_ws("\t", *[F.lit(f) for f in FIXED_VCF_FIELDS], F.lit(sample)).alias("text"))
    call = F.get(F.col("calls"), idx)
    data = records.filter(F.coalesce(has_nonref_allele(call), F.lit(False))).select(
        F.lit(2).alias("_part"), F.col("line_no").cast("long").alias("_ord"),
        F.concat_ws("\t", "chrom", F.col("pos").cast("string"), "vid", "ref", "alt",
                    F.when(F.col("qual").isNull(), F.lit(".")).otherwise(F.col("qual").cast("string")),
                    "filter", "info", "format", call).alias("text"))
    lines = meta.unionByName(chrom_line).unionByName(data)
    ranked = ordering.global_rank(lines, [F.col("_part"), F.col("_ord")], "seq")
    return ranked.select("seq", "text")


def export_sample_vcf(spark: SparkSession, data_dir: str, sample: str = "F01-1") -> DataFrame:
    """One sample's VCF written as ordered text parts; returns its numbered lines."""
    header = table(spark, data_dir, "vcf_header")
    samples = header_samples(header)
    lines = sample_vcf_lines(header, table(spark, data_dir, "vcf_records"), samples, sample)
    path = fresh_path(spark, f"vcf_{sample}")
    sinks.write_vcf_text(lines, path)
    return lines


def plain_decimal(number: Column) -> Column:
    """The shortest decimal without exponent that gives the same number; ``.`` if it is null or not finite."""
    shortest = number.cast("string")
    plain = F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(F.abs(number) < float("inf"), F.coalesce(plain, shortest)).otherwise(".")


def split_cohort_vcf(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One VCF per sample, with its own header and the lines where it varies, written in one pass over the cohort.

    Lines whose number of calls is not that of the samples are in no VCF; they
    are written to a folder of their own. Returns the numbered lines of all VCFs.
    """
    header, records = table(spark, data_dir, "vcf_header"), table(spark, data_dir, "vcf_records")
    samples = header_samples(header)
    path = path or fresh_path(spark, "sample-vcfs")
    fits = F.coalesce(F.size("calls") == len(samples), F.lit(False))
    records.filter(~fits).write.parquet(f"{path}-rejected")

    ids = F.array(*map(F.lit, samples))
    heads = header.filter(F.col("text").startswith("##")).select(
        F.explode(ids).alias("sample_id"), F.lit(0).alias("part"), F.col("line_no").cast("long").alias("place"), "text")
    names = spark.range(1).select(F.explode(ids).alias("sample_id")).select(
        "sample_id", F.lit(1).alias("part"), F.lit(0).cast("long").alias("place"),
        F.concat_ws("\t", *map(F.lit, FIXED_VCF_FIELDS), "sample_id").alias("text"))
    site = F.concat_ws("\t", "chrom", F.col("pos").cast("string"), "vid", "ref", "alt", plain_decimal(F.col("qual")), "filter", "info", "format")
    varying = F.filter(F.arrays_zip(ids.alias("sample_id"), F.col("calls").alias("call")),
                       lambda each: F.coalesce(has_nonref_allele(each["call"]), F.lit(False)))
    sites = records.filter(fits).select("line_no", site.alias("site"), F.inline(varying)).select(
        "sample_id", F.lit(2).alias("part"), F.col("line_no").cast("long").alias("place"), F.concat_ws("\t", "site", "call").alias("text"))
    sinks.write_sample_vcfs(heads.unionByName(names).unionByName(sites), path)
    lines = numbered_lines(spark, path, parts=True)
    return lines.select(F.regexp_replace("source_file", "^sample_id=", "").alias("sample_id"), F.col("file_line").alias("seq"), "text")


def write_variant_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """A raw site list converted to headerless, normalised variant-list text with scores."""
    sites, short = dbs.import_site_list(table(spark, data_dir, "site_lines"))
    variants = reliable_checkpoint(dbs.site_variant_list(sites))
    path = fresh_path(spark, "variant_list")
    sinks.write_variant_list(variants, path)
    return variants


def import_site_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short site lines (fewer than six fields) reported with their field counts."""
    _, short = dbs.import_site_list(table(spark, data_dir, "site_lines"))
    return short


def publish_annotation_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current clinical database laid out by chromosome and position, with bin summary."""
    current = dbs.latest_release(dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records")))
    path = fresh_path(spark, "clinvar_published")
    database = current.select("chrom", "start", "end", "ref", "alt", "release", "clnsig")
    table_path, _ = sinks.publish_annotation_db(database, path)
    return spark.read.schema(database.schema).parquet(table_path).select("chrom", "start", "end", "ref", "alt", "release",
                                                 "clnsig")


def look_up_clinical_records(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Every current clinical record that shares a base with an allele of the input list.

    ``database`` is the table folder of a published database; one is published first where it is not given.
    """
    if database is None:
        records = dbs.latest_release(dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records")))
        database, _ = sinks.publish_annotation_db(records.select(*IDENTITY, "release", "clnsig"), fresh_path(spark, "clinvar_published"))
    published = spark.read.schema("start long, end long, ref string, alt string, release string, clnsig string, chrom string").parquet(database)
    listed, _ = read_variant_list(table(spark, data_dir, "variant_list"))
    pairs = annotate.records_at(listed.drop("others"), published)
    same = reduce(and_, (F.col(f"position.{mine}") == F.col(f"record.{theirs}")
                         for mine, theirs in (("start", "start"), ("end", "end"), ("ref", "ref"), ("obs", "alt"))))
    return pairs.select("position.line_no", *(f"record.{name}" for name in (*IDENTITY, "release", "clnsig")),
                        F.coalesce(same, F.lit(False)).alias("same_allele"))


def arrange_report(spark: SparkSession, data_dir: str, layout: str = "hg38") -> DataFrame:
    """Report columns ordered by group with the display key last."""
    return arrange(table(spark, data_dir, "variant_report"), layout)



# ------------------------------------------------- plain-SQL statements of the results
# Each statement restates a job's default result over the tables registered
# as views under their names; tests compare the two.

_HEADER = "h AS (SELECT string_split(text, chr(9)) AS f FROM vcf_header WHERE text LIKE '#CHROM%')"
WRITE_PER_SAMPLE_REPORTS_SQL = (
    f"WITH {_HEADER}, s AS (SELECT unnest(h.f[10:]) AS sample_id, generate_subscripts(h.f[10:], 1) AS p "
    "FROM h) SELECT s.sample_id, r.row_no, r.chrom, r.start, r.\"end\", r.ref, r.obs, r.gene, "
    f"r.calls[s.p] AS call FROM variant_report r, s WHERE {q.carrier('r.calls[s.p]', 'r.alt_index')}")
_F011 = q.call_of("F01-1")
EXPORT_SAMPLE_VCF_SQL = (
    "WITH lines AS (SELECT 0 AS part, line_no AS ord, text FROM vcf_header WHERE starts_with(text, '##') "
    "UNION ALL SELECT 1, line_no, concat_ws(chr(9), '#CHROM', 'POS', 'ID', 'REF', 'ALT', 'QUAL', 'FILTER', "
    "'INFO', 'FORMAT', 'F01-1') FROM vcf_header WHERE starts_with(text, '#CHROM') "
    "UNION ALL SELECT 2, line_no, concat_ws(chr(9), chrom, CAST(pos AS VARCHAR), vid, ref, alt, "
    "coalesce(CAST(qual AS VARCHAR), '.'), filter, info, format, " + _F011 + ") FROM vcf_records "
    f"WHERE len(list_filter({q.alleles(_F011)}, lambda x: TRY_CAST(x AS INTEGER) > 0)) > 0) "
    "SELECT row_number() OVER (ORDER BY part, ord) AS seq, text "
    "FROM lines")
WRITE_VARIANT_LIST_SQL = (
    "WITH t AS (SELECT line_no, string_split(regexp_replace(text, '[\\r\\n]+$', ''), chr(9)) AS f "
    "FROM site_lines WHERE NOT starts_with(text, '#')), s AS (SELECT line_no, f[1] AS chrom, "
    "TRY_CAST(f[2] AS BIGINT) AS pos, upper(f[4]) AS r0, unnest(string_split(upper(f[5]), ',')) AS a0, "
    "f[6] AS score FROM t WHERE len(f) >= 6), m AS (SELECT line_no, chrom, pos, score, "
    "CASE WHEN length(r0) = 1 AND length(a0) = 1 AND NOT regexp_matches(r0, '^[ACGT]$') THEN '0' "
    "ELSE r0 END AS r1, CASE WHEN length(r0) = 1 AND length(a0) = 1 AND NOT regexp_matches(a0, '^[ACGT]$') "
    "THEN '0' ELSE a0 END AS a1 FROM s WHERE a0 <> '.') "
    f"SELECT line_no, chrom, {q.normalized('pos', 'r1', 'a1')}, score FROM m")
PUBLISH_ANNOTATION_DB_SQL = (
    "WITH cx AS (SELECT line_no, release, chrom AS c0, pos, ref AS r0, info, "
    "unnest(string_split(alt, ',')) AS a FROM clinvar_records), "
    f"db AS (SELECT line_no, release, {q.canon_chrom('c0')} AS chrom, {q.normalized('pos', 'r0', 'a')}, "
    "CASE WHEN regexp_matches(info, '(^|;)CLNSIG=') THEN regexp_extract(info, '(^|;)CLNSIG=([^;]*)', 2) END "
    "AS clnsig FROM cx) SELECT chrom, start, \"end\", ref, alt, release, clnsig FROM (SELECT *, "
    "row_number() OVER (PARTITION BY chrom, start, \"end\", ref, alt ORDER BY release DESC, "
    "line_no DESC) AS rn FROM db) WHERE rn = 1")
LOAD_VCF_SQL = (
    f"WITH {_HEADER} SELECT line_no, {q.canon_chrom()} AS chrom, pos, ref, string_split(alt, ',') AS alts, "
    "qual, filter, info, format, list_transform(calls, lambda c, i: {'sample_id': h.f[9 + i], "
    "'alleles': list_transform(string_split_regex(split_part(c, ':', 1), '[/|]'), "
    "lambda a: TRY_CAST(a AS INTEGER)), 'phased': contains(split_part(c, ':', 1), '|'), 'raw': c}) AS calls "
    "FROM vcf_records, h WHERE len(calls) = len(h.f) - 9")
