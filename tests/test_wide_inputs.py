"""Inputs beyond usual sizes: made-up long contigs, many alleles, wide CSV rows and several VCF files."""

import os

import pytest

from varloom.operators.annotate import combine_hits
from varloom.operators.genes import annotate_gene_context
from varloom.plans.annotation import allele_rows
from varloom.sources.report_text import read_annotation_csv
from varloom.sources.vcf import read_vcf


def test_line_with_more_than_a_thousand_alleles(spark):
    alts = ",".join("A" * n for n in range(2, 1503))
    row = (7, "1", 10, ".", "A", alts, None, "PASS", ".", "GT", ["0/1"])
    records = spark.createDataFrame([row], "line_no long, chrom string, pos long, vid string, ref string, alt string, "
                                           "qual double, filter string, info string, format string, calls array<string>")
    assert allele_rows(records, 1).select("row_no").distinct().count() == 1501


def test_nearest_gene_beyond_the_last_transcript(spark):
    exons = [(100, 200)]
    transcripts = spark.createDataFrame(
        [("T", "G", "1", "+", 100, 200, None, None, exons, None)],
        "transcript_id string, gene string, chrom string, strand string, start long, end long, cds_start long, "
        "cds_end long, exons array<struct<start: long, end: long>>, cds_sequence string")
    alleles = spark.createDataFrame([("1", 900_000_000, 900_000_000)], "chrom string, start long, end long")
    row = annotate_gene_context(alleles, transcripts).first()
    assert (row.func, row.gene, row.gene_detail) == ("intergenic", "G;NONE", "dist=899999800;dist=NONE")


def test_csv_is_as_wide_as_its_widest_row(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write('Chr,Alt.x\n"1","a,b"\n"2","c","d","e ""f"", g"\n')
    with open(os.path.join(scratch, "b.csv"), "w") as file:
        file.write('Chr,Alt.x\n"3","h"\n')
    rows = sorted(map(tuple, read_annotation_csv(spark, scratch).collect()))
    assert rows == [("1", "a,b", None, None), ("2", "c", "d", 'e "f", g'), ("3", "h", None, None)]


def test_files_with_samples_in_another_order_are_refused(spark, scratch):
    for name, samples in (("a.vcf", "S1\tS2"), ("b.vcf", "S2\tS1")):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(f"#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t{samples}\n")
    with pytest.raises(ValueError, match="another order"):
        read_vcf(spark, scratch)


def test_matching_hit_without_a_value_stays_null(spark):
    ids = spark.createDataFrame([("1", 1, 1, "A", "C"), ("1", 2, 2, "A", "C")], "chrom string, start long, end long, ref string, alt string")
    hits = spark.createDataFrame([(1, "d", None, "1", 1, 1, "A", "C")],
                                 "line_no long, db string, value string, chrom string, start long, end long, ref string, obs string")
    assert {r.start: r.d for r in combine_hits(ids, hits, ["d"]).collect()} == {1: None, 2: ""}
