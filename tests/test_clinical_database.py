"""The stored and the published clinical database; all records are made up for the tests."""

import os

import pytest

from varloom.jobs import io
from varloom.operators.annotate import records_at
from varloom.sinks.tables import ClinvarStore, publish_annotation_db
from varloom.sources.databases import build_clinvar_db

RECORDS = "line_no long, release string, chrom string, pos long, vid string, ref string, alt string, info string"


def release(spark, date, *alleles):
    rows = [(i, date, chrom, pos, ".", "A", "C", f"CLNSIG={sig}") for i, (chrom, pos, sig) in enumerate(alleles)]
    return build_clinvar_db(spark.createDataFrame(rows, RECORDS))


def labels(database):
    return {(row.chrom, row.start): row.clnsig for row in database.collect()}


def test_a_merge_writes_only_the_chromosomes_of_its_release(spark, scratch):
    store = ClinvarStore(spark, scratch)
    store.merge(release(spark, "20200101", ("1", 5, "Benign"), ("2", 7, "Benign"), ("X", 9, "Benign")))
    before = store.folders()
    merged = store.merge(release(spark, "20210101", ("chr2", 7, "Pathogenic"), ("MT", 3, "Benign")))
    assert labels(merged) == {("1", 5): "Benign", ("2", 7): "Pathogenic", ("X", 9): "Benign", ("MT", 3): "Benign"}
    assert {chrom for chrom, folder in store.folders().items() if before.get(chrom) != folder} == {"2", "MT"}
    assert labels(store.merge(release(spark, "20220101"))) == labels(merged)


def test_a_failed_merge_changes_nothing(spark, scratch, monkeypatch):
    store = ClinvarStore(spark, scratch)
    store.merge(release(spark, "20200101", ("1", 5, "Benign")))
    with monkeypatch.context() as patch:
        patch.setattr(store, "_list_path", lambda number: 1 / 0 if number == 2 else ClinvarStore._list_path(store, number))
        with pytest.raises(ZeroDivisionError):
            store.merge(release(spark, "20210101", ("1", 5, "Pathogenic")))
    assert labels(ClinvarStore(spark, scratch).read()) == {("1", 5): "Benign"}
    assert labels(store.merge(release(spark, "20210101", ("1", 5, "Pathogenic")))) == {("1", 5): "Pathogenic"}


def test_published_layout_and_bins(spark, scratch):
    rows = [("1", 1500, 1502, "AAA", "-"), ("1", 10, 10, "A", "C"), ("1", 999, 1001, "AAA", "-"), ("2", 5, 5, "-", "T")]
    table, bins = publish_annotation_db(spark.createDataFrame(rows, "chrom string, start long, end long, ref string, alt string"), scratch)
    assert {name for name in os.listdir(table) if name.startswith("chrom=")} == {"chrom=1", "chrom=2"}
    for folder in ("chrom=1", "chrom=2"):
        for name in os.listdir(f"{table}/{folder}"):
            if name.endswith(".parquet"):
                starts = [row.start for row in spark.read.parquet(f"{table}/{folder}/{name}").collect()]
                assert starts == sorted(starts)
    assert sorted(tuple(row) for row in spark.read.parquet(bins).collect()) == [("1", 0, 2, 10, 1001), ("1", 1000, 1, 1500, 1502), ("2", 0, 1, 5, 5)]


def test_look_up_reads_only_the_chromosomes_it_needs(spark, scratch):
    rows = [(chrom, at, at + 2, "AAA", "-") for chrom in ("1", "2", "3") for at in range(0, 50, 10)]
    schema = "chrom string, start long, end long, ref string, alt string"
    table, _ = publish_annotation_db(spark.createDataFrame(rows, schema), scratch)
    wanted = [(1, "2", 12, 12, "A"), (2, "2", 13, 13, "A"), (3, "2", 9, 31, "A"), (4, "2", 22, 40, "-"), (5, "2", 20, 19, "A"), (6, "9", 1, 1, "A")]
    found = records_at(spark.createDataFrame(wanted, "line_no long, chrom string, start long, end long, ref string"),
                       spark.read.schema(schema).parquet(table))
    assert sorted((r.position.line_no, r.record.start) for r in found.collect()) == [(1, 10), (3, 10), (3, 20), (3, 30), (4, 20)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "chrom" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_look_up_matches_every_overlap(spark, sf001):
    found = {(r.line_no, r.chrom, r.start, r.end, r.ref, r.alt): r.same_allele for r in io.look_up_clinical_records(spark, sf001).collect()}
    records = io.publish_annotation_db(spark, sf001).collect()
    listed, _ = io.read_variant_list(spark.read.parquet(f"{sf001}/variant_list.parquet"))
    expected = {}
    for line in listed.collect():
        last = line.start if line.ref == "-" else line.end
        for r in records:
            if r.chrom == line.chrom and r.start <= last and line.start <= (r.start if r.ref == "-" else r.end) and line.start <= last:
                expected[line.line_no, r.chrom, r.start, r.end, r.ref, r.alt] = (r.start, r.end, r.ref, r.alt) == (line.start, line.end, line.ref, line.obs)
    assert found == expected
