"""Cohort screens on small rows made for the tests."""

import math
import os

from varloom.jobs import screening as jobs
from varloom.operators import screening
from varloom.operators.genes import annotate_gene_context
from varloom.sinks.tables import ClinvarStore
from varloom.sources.variant_list import read_variant_list


def test_pedigree_errors(spark):
    # Calls of child, father, mother.
    lines = [("1", ["0/1", "0/0", "0/1"]),    # fits
             ("chr2", ["1|1", "0/1", "0/0"]),  # the mother has no allele 1
             ("3", ["0/2", "0/1", "0/1"]),    # nobody has allele 2
             ("4", ["0/1", "./.", "0/1"]),    # not called
             ("5", ["0/1", "1", "0/1"]),      # haploid
             ("X", ["1/1", "0/0", "0/0"])]    # no autosome
    records = spark.createDataFrame(lines, "chrom string, calls array<string>")
    trios = [("c", "m", "f"), ("m", "c", "f")]
    rows = {r["sample_id"]: r for r in screening.check_pedigrees(records, ["c", "f", "m"], trios).collect()}
    assert (rows["c"]["father_id"], rows["c"]["n_tested"], rows["c"]["n_errors"]) == ("f", 3, 2)
    assert rows["c"]["error_rate"] == 2 / 3
    none = screening.check_pedigrees(records.limit(0), ["c", "f", "m"], trios[:1]).first()
    assert (none["n_tested"], none["n_errors"], none["error_rate"]) == (0, 0, None)
    assert screening.check_pedigrees(records, ["c", "f", "m"], []).count() == 0


def test_fisher_matches_enumeration(spark):
    cases, controls = 5, 7
    cells = [(a, b) for a in range(cases + 1) for b in range(controls + 1)]
    from pyspark.sql import functions as F
    got = spark.createDataFrame(cells, "a long, b long").select(
        "a", "b", screening.fisher_greater(F.col("a"), F.col("b"), cases, controls).alias("p")).collect()
    for a, b, p in got:
        k = a + b
        want = sum(math.comb(cases, i) * math.comb(controls, k - i) for i in range(a, min(cases, k) + 1)) / math.comb(12, k)
        assert abs(p - want) < 1e-12


def test_variant_list_lines(spark):
    lines = ["chrM\t5\t5\ta\tg\thet\t1.5\tpanel run 3\r", "1 7 8 AC - note", "2\t9\t9\tA\tT", "2\t9\t9\tA\tT\t",
             "1\tx\t9\tA\tT", "1\t9\t9\tA", "", None, "1\t99999999999999999999\t9\tA\tT"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, text string")
    variants, rejected = read_variant_list(table)
    assert [tuple(r) for r in variants.orderBy("line_no").collect()] == [
        (0, "MT", 5, 5, "A", "G", ["het", "1.5", "panel run 3"]), (1, "1", 7, 8, "AC", "-", ["note"]),
        (2, "2", 9, 9, "A", "T", []), (3, "2", 9, 9, "A", "T", [])]
    assert [tuple(r) for r in rejected.orderBy("line_no").collect()] == list(enumerate(lines))[4:]


def test_clinical_store_is_reopened_after_a_failed_merge(spark, scratch):
    def release(date, label):
        return spark.createDataFrame([(1, date, "1", 5, 5, "A", "G", label)],
                                     "line_no long, release string, chrom string, start long, end long, ref string, alt string, clnsig string")
    root = os.path.join(scratch, "clinical")
    assert ClinvarStore(spark, root).read() is None
    ClinvarStore(spark, root).merge(release("20200101", "Benign"))
    # A list without its success mark is what a failed merge leaves.
    os.makedirs(os.path.join(root, "lists", "00002"))
    again = ClinvarStore(spark, root)
    assert again.read().first()["clnsig"] == "Benign"
    for _ in range(2):
        assert [r["clnsig"] for r in again.merge(release("20210101", "Pathogenic")).collect()] == ["Pathogenic"]
    assert [r["clnsig"] for r in ClinvarStore(spark, root).merge(release("20190101", "Benign")).collect()] == ["Pathogenic"]


def test_every_touched_base_is_classed_and_ties_are_alphabetical(spark):
    exons = [(101, 200), (301, 400)]
    transcripts = spark.createDataFrame(
        [("t1", "1", "+", 101, 400, 151, 350, exons, "A" * 100, "GB"), ("t2", "1", "+", 50101, 50400, None, None,
          [(50101, 50200), (50301, 50400)], None, "GD"), ("t3", "1", "-", 50101, 50200, None, None, [(50101, 50200)], None, "GC"),
         ("t4", "1", "+", 350, 400, None, None, [(350, 400)], None, "GA")],
        "transcript_id string, chrom string, strand string, start long, end long, cds_start long, cds_end long, "
        "exons array<struct<start: long, end: long>>, cds_sequence string, gene string")
    places = {(200, 201): ("exonic;splicing", "GB"), (150, 151): ("exonic", "GB"), (140, 141): ("UTR5", "GB"),
              (203, 203): ("intronic", "GB"), (202, 204): ("splicing", "GB"), (50200, 50204): ("ncRNA_exonic;ncRNA_splicing;ncRNA_intronic", "GC;GD"),
              (20000, 20000): ("intergenic", "GA;GC"), (60000, 60000): ("intergenic", "GD;NONE")}
    alleles = spark.createDataFrame([("1", *place) for place in places], "chrom string, start long, end long")
    found = annotate_gene_context(alleles, transcripts).collect()
    assert {(r["start"], r["end"]): (r["func"], r["gene"]) for r in found} == places


def test_trio_counts_add_up_to_the_report(spark, sf001):
    from varloom.jobs.reports import trio_report
    counts = jobs.trio_report_counts(spark, sf001).collect()
    assert len(counts) == 12
    assert sum(r["n_rows"] for r in counts) == trio_report(spark, sf001).count()


def test_extra_samples_keep_all_their_alleles_on_contrasted_lines(spark, sf001):
    from varloom.jobs.cohort import contrast_cases_controls
    rows = jobs.extra_sample_report(spark, sf001)
    lines = contrast_cases_controls(spark, sf001).select("line_no")
    assert rows.count() > 0 and rows.join(lines, "line_no", "left_anti").count() == 0
    assert {r[0] for r in rows.select("sample_id").distinct().collect()} == {"N001", "N003"}
    assert rows.count() == rows.select("sample_id", "line_no", "alt_index").distinct().count()


def test_case_counts_match_carriers_of_shared_alleles(spark, sf001):
    from varloom.jobs.reports import case_control_report
    counts = {(r["sample_id"], r["tier"]): r["n_rows"] for r in jobs.case_control_counts(spark, sf001).collect()}
    report = case_control_report(spark, sf001).filter("tier = 'all'").groupBy("sample_id").count().collect()
    assert report and {(r["sample_id"], "all"): r["count"] for r in report} == {k: n for k, n in counts.items() if k[1] == "all"}
    assert all(counts[case, "best"] <= n for (case, tier), n in counts.items() if tier == "all")
