"""Genotype classes, allele normalisation and text helpers on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from varloom.functions.alleles import normalized_allele
from varloom.functions.genotypes import call_state, state_class
from varloom.operators import cohort, reshape
from varloom.sources import databases as dbs

GENOTYPES = [
    ("0/1:9,8", 1, "het"), ("1|0", 1, "het"), ("1/1", 1, "hom"), ("1|1", 1, "hom"),
    ("0/0", 1, "absent"), ("0|0", 1, "absent"), ("./.", 1, "absent"), ("./1", 1, "carrier"),
    (".|.", 1, "absent"), (".", 1, "absent"), ("0/1:9,8:0|0", 1, "het"), ("1", 1, "hom"),
    ("0/2", 2, "het"), ("0/1", 2, "absent"), ("1/2", 2, "het"), ("2/2", 2, "hom"),
]


@pytest.mark.parametrize("call,alt_index,expected", GENOTYPES)
def test_genotype_class(spark, call, alt_index, expected):
    df = spark.createDataFrame([(call, alt_index)], "c string, a int")
    got = df.select(state_class(call_state(F.col("c"), F.col("a")))).first()[0]
    assert got == expected


NORMALISED = [
    (100, "a", "g", (100, 100, "A", "G")),
    (100, "ATG", "A", (101, 102, "TG", "-")),
    (100, "A", "ATG", (100, 100, "-", "TG")),
    (100, "AT", "ATCC", (101, 101, "-", "CC")),
    (100, "AT", "GC", (100, 101, "AT", "GC")),
    (100, "ATG", "AC", (100, 102, "ATG", "AC")),
]


@pytest.mark.parametrize("pos,ref,alt,expected", NORMALISED)
def test_normalisation(spark, pos, ref, alt, expected):
    df = spark.createDataFrame([(pos, ref, alt)], "p long, r string, a string")
    n = df.select(normalized_allele(F.col("p"), F.col("r"), F.col("a")).alias("n")).first()[0]
    assert tuple(n) == expected


def test_split_clean_and_site_list(spark):
    # Made-up site lines: a header, a comment, a short line, a CR ending and a multi-allelic site.
    lines = spark.createDataFrame([
        (1, "#chrom\tpos\tid\tref\talt\tscore"), (2, "# note"),
        (3, "1\t100\ts1\tN\tG\t0.5"), (4, "1\t200\ts2\tA\tG,AT\t0.7\r"),
        (5, "1\t300\ts3\tA\tT"), (6, "1\t400\ts4\tA\t.\t0.1\textra=1")], "line_no long, text string")
    sites, short = dbs.import_site_list(lines)
    assert sorted(r[0] for r in sites.select("line_no").collect()) == [3, 4, 6]
    assert [r[0] for r in short.select("line_no").collect()] == [5]
    variants = {tuple(r) for r in dbs.site_variant_list(sites).select(
        "line_no", "start", "end", "ref", "alt", "score").collect()}
    assert variants == {(3, 100, 100, "0", "G", "0.5"), (4, 200, 200, "A", "G", "0.7"),
                        (4, 200, 200, "-", "T", "0.7")}


def test_allele_fraction_and_contrast(spark):
    df = spark.createDataFrame([(1, "G", ["0/1", "1/1", "./."])], "line_no long, alt string, calls array<string>")
    af = cohort.cohort_allele_fraction(df).first()["allele_fraction"]
    assert af == pytest.approx(0.75)
    recs = spark.createDataFrame([(1, ["1/1", "0/1", "0/0"]), (2, ["0/1", "1|0", "0/0"])],
                                 "line_no long, calls array<string>")
    kept = cohort.contrast_cases_controls(recs, ["case", "c1", "c2"], ["case"], ["c1", "c2"])
    assert [r[0] for r in kept.select("line_no").collect()] == [1]


def test_cdna_to_hgvs_is_idempotent(spark):
    df = spark.createDataFrame([("G:T1:exon2:c.A123G:p.K41R,G:T2:exon1:c.12delA:p.fs",)], "aa_change string")
    once = reshape.cdna_to_hgvs(df)
    twice = reshape.cdna_to_hgvs(once)
    assert once.first()[0] == "G:T1:exon2:c.123A>G:p.K41R,G:T2:exon1:c.12delA:p.fs"
    assert twice.first()[0] == once.first()[0]


def test_hits_last_line_wins(spark):
    hits = spark.createDataFrame([(1, "db1", "a", "1", 5, 5, "A", "G"), (2, "db1", "b", "1", 5, 5, "A", "G")],
                                 "line_no long, db string, value string, chrom string, start long, `end` long, ref string, obs string")
    assert dbs.dedupe_hits(hits).select("value").first()[0] == "b"


def test_clinvar_upsert_is_idempotent(spark):
    recs = spark.createDataFrame([
        (1, "20230101", "1", 10, "A", "G", "CLNSIG=Benign"),
        (2, "20240101", "chr1", 10, "a", "g", "CLNSIG=Pathogenic;CLNREVSTAT=x"),
        (3, "20230101", "1", 20, "AT", "A", "ALLELEID=5")],
        "line_no long, release string, chrom string, pos long, ref string, alt string, info string")
    db = dbs.build_clinvar_db(recs)
    once = dbs.upsert_clinvar_releases(None, db)
    again = dbs.upsert_clinvar_releases(once.select(*db.columns), db)
    rows = sorted(tuple(r) for r in again.select("chrom", "start", "ref", "alt", "release", "clnsig").collect())
    assert rows == [("1", 10, "A", "G", "20240101", "Pathogenic"), ("1", 21, "T", "-", "20230101", None)]


def test_row_genotype_alleles_matches_per_call_split(spark):
    from pyspark.sql import functions as F
    from varloom.functions.genotypes import genotype_alleles, row_genotype_alleles
    # Made-up calls: phased, haploid, no-calls, extra sub-fields, a null call and empty rows.
    rows = [(["0/1:12,9:21", "1|2:3", "./.", "1"],), (["0|0:PGT=0|1", None, "2/."],), ([],), ([None],),
            (["."],)]
    df = spark.createDataFrame(rows, "calls array<string>")
    got = df.select(row_genotype_alleles("calls").alias("a")).collect()
    want = df.select(F.flatten(F.transform(F.array_compact("calls"), lambda c: genotype_alleles(c)))
                     .alias("a")).collect()
    assert [r["a"] for r in got] == [r["a"] for r in want]
    assert got[0]["a"] == ["0", "1", "1", "2", ".", ".", "1"]
