"""Runnable end-to-end jobs: the annotation job and the labelled candidate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.alleles import IDENTITY
from varloom.jobs.common import REPORT_ROW_COLS, report_and_samples, table
from varloom.operators import cohort as coh
from varloom.operators import genes
from varloom.operators.coding import coding_changes
from varloom.operators.reshape import vcf_alleles
from varloom.plans import reports
from varloom.plans.annotation import annotate_vcf as run_annotate_vcf
from varloom.sources import databases as dbs
from varloom.sources.samples import affected_members, header_samples, role_members

LABEL_COLS = ["model", "tier", *REPORT_ROW_COLS]


def _annotation_inputs(spark: SparkSession, data_dir: str):
    return dict(hits=table(spark, data_dir, "annotation_hits"),
                clinvar_records=table(spark, data_dir, "clinvar_records"),
                regions=dbs.read_regions(table(spark, data_dir, "region_tracks")),
                scores=table(spark, data_dir, "gene_scores"),
                transcripts=table(spark, data_dir, "transcripts"))


def annotate_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort VCF as a per-allele annotated report."""
    records = table(spark, data_dir, "vcf_records")
    samples = header_samples(table(spark, data_dir, "vcf_header"))
    return run_annotate_vcf(records, samples, **_annotation_inputs(spark, data_dir))


def annotate_gene_context(spark: SparkSession, data_dir: str) -> DataFrame:
    alleles = vcf_alleles(table(spark, data_dir, "vcf_records"))
    out = genes.annotate_gene_context(alleles, table(spark, data_dir, "transcripts"))
    return out.select("line_no", "alt_index", "chrom", "start", "end", "ref", "alt", "func", "gene",
                      "gene_detail")


def annotate_coding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per allele that changes coding bases, and transcript: effect and cDNA/protein change."""
    alleles = vcf_alleles(table(spark, data_dir, "vcf_records"))
    changes = coding_changes(alleles, table(spark, data_dir, "transcripts"))
    return alleles.join(changes, IDENTITY).select(
        "line_no", "alt_index", *IDENTITY, "transcript_id", "gene", "exon", "whole", "effect", "cdna_change", "protein_change")


def trio_report(spark: SparkSession, data_dir: str, child: str = "F01-1", mother: str = "F01-3",
                father: str = "F01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return reports.trio_report(df, samples, child, mother, father).select(*LABEL_COLS, "origin")


def family_report(spark: SparkSession, data_dir: str, family_id: str = "F04") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    affected = affected_members(table(spark, data_dir, "cohort_samples"), family_id, samples)
    return reports.family_report(df, samples, affected).select(*LABEL_COLS, "calls")


def couple_report(spark: SparkSession, data_dir: str, couple_id: str = "C01") -> DataFrame:
    """Carrier screen of a couple; the partners are the couple's female and male partner."""
    df, samples = report_and_samples(spark, data_dir)
    ped = table(spark, data_dir, "cohort_samples")
    partners = ped.filter((F.col("family_id") == couple_id) & (F.col("role") == "partner"))
    by_sex = {r["sex"]: r["sample_id"] for r in partners.select("sample_id", "sex").collect()}
    mother, father = by_sex.get("F"), by_sex.get("M")
    if not mother or not father:
        raise ValueError(f"couple {couple_id!r} needs one female and one male partner")
    return reports.couple_report(df, samples, mother, father).select(*LABEL_COLS, "origin")


def _family_roles(spark, data_dir, family_id):
    ped = table(spark, data_dir, "cohort_samples")
    rows = ped.filter(F.col("family_id") == family_id).select("sample_id", "role").collect()
    return {r["role"]: r["sample_id"] for r in rows}, rows


def twin_report(spark: SparkSession, data_dir: str, family_id: str = "F02") -> DataFrame:
    """Discordant and concordant sparse-model rows of a twin pair, in all and best tiers."""
    df, samples = report_and_samples(spark, data_dir)
    roles, _ = _family_roles(spark, data_dir, family_id)
    twins = (roles["proband"], roles["twin"])
    out = reports.twin_report(df, samples, twins, roles["mother"], roles["father"])
    return out.select("sample_id", "sharing", "model", "tier", *REPORT_ROW_COLS)


def sparse_trio_report(spark: SparkSession, data_dir: str, family_id: str = "F02") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    roles, _ = _family_roles(spark, data_dir, family_id)
    out = reports.sparse_trio_report(df, samples, roles["proband"], roles["mother"], roles["father"])
    return out.select("model", *REPORT_ROW_COLS, "origin")


def case_control_report(spark: SparkSession, data_dir: str, group: str = "CC1") -> DataFrame:
    """Contrast cases with controls, annotate the kept sites once, then intersect the cases."""
    records = table(spark, data_dir, "vcf_records")
    samples = header_samples(table(spark, data_dir, "vcf_header"))
    ped = table(spark, data_dir, "cohort_samples")
    cases = role_members(ped, "case", samples, group)
    controls = role_members(ped, "control", samples, group)
    contrasted = coh.contrast_cases_controls(records, samples, cases, controls)
    annotated = run_annotate_vcf(contrasted, samples, **_annotation_inputs(spark, data_dir))
    out = reports.case_control_report(annotated, samples, cases)
    return out.select("sample_id", "tier", *REPORT_ROW_COLS, "func", "filter")
