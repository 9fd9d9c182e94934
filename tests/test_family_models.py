"""Hand-worked family of four: every inheritance model on twelve invented variants.

Samples are mother, father, child and the child's co-twin; all frequencies
other than ``exac03`` are missing. Gene and sample names are made up.
"""

import pytest
from pyspark.sql import functions as F

from varloom.operators import filters as flt
from varloom.operators import inheritance as inh
from varloom.operators import sparse
from varloom.plans import reports
from varloom.plans.layouts import arrange_report

SAMPLES = ["mother", "father", "child", "twin"]
FREQS = ["esp6500siv2_all", "g1000_2015aug_all", "gnomad211_exome", "gnomad312_genome",
         "gnomad30_genome"]
# id, chrom, gene, func, filter, exac03, clnsig, mother, father, child, twin
ROWS = [
    ("v01", "1", "GA", "exonic", "PASS", ".", ".", "0/0", "0/0", "0/1", "0/1"),
    ("v02", "1", "GB", "intronic", "PASS", "0.2", ".", "./.", "0/0", "0/1", "0/0"),
    ("v03", "2", "GC", "exonic", "PASS", ".", ".", "0/1", "0/0", "0/1", "0/1"),
    ("v04", "2", "GC", "splicing", ".", "0.00005", ".", "0/0", "0/1", "0/1", "0/1"),
    ("v05", "2", "GC", "intronic", "PASS", "0.3", ".", "0/1", "0/0", "0/1", "0/0"),
    ("v06", "3", "GD", "exonic", "PASS", ".", ".", "0/1", "0/0", "0/1", "0/0"),
    ("v07", "3", "GD", "exonic", "PASS", "0.0001", ".", "0/0", "0/1", "0/1", "0/0"),
    ("v08", "4", "GE", "exonic", "PASS", ".", "Pathogenic", "0/1", "0/1", "1/1", "1/1"),
    ("v09", "X", "GF", "exonic", "PASS", ".", ".", "0/1", "0/0", "1/1", "0/0"),
    ("v10", "5", "GG", "exonic;splicing", "PASS", ".",
     "Conflicting_interpretations_of_pathogenicity", "0/0", "0/0", "0/1", "0/0"),
    ("v11", "6", "GH", "UTR5", "LowQual", ".", "Likely_pathogenic", "0/1", "0/0", "0/0", "0/0"),
    ("v12", "1", "GA", "exonic", "PASS", ".", ".", "0/1", "0/0", "0/1", "0/0"),
]


@pytest.fixture(scope="module")
def family(spark):
    data = []
    for i, (vid, chrom, gene, func, filt, exac, clnsig, m, f, c, t) in enumerate(ROWS, start=1):
        data.append((i, vid, chrom, 1000 * i, 1000 * i, "A", "G", 1, gene, func, filt, exac,
                     clnsig, [m, f, c, t]) + tuple("." for _ in FREQS))
    schema = ("row_no long, vid string, chrom string, start long, `end` long, ref string, "
              "obs string, alt_index int, gene string, func string, filter string, exac03 string, "
              "clnsig string, calls array<string>, " + ", ".join(f"{c} string" for c in FREQS))
    return spark.createDataFrame(data, schema)


def ids(df):
    return sorted(r[0] for r in df.select("vid").collect())


def test_trio_models(family):
    dn = inh.trio_de_novo(family, SAMPLES, "child", "mother", "father")
    assert ids(dn) == ["v01", "v02", "v10"]
    assert ids(flt.splice_candidates(dn)) == ["v02"]
    assert ids(flt.best_candidates(dn)) == ["v01"]
    assert ids(inh.trio_recessive(family, SAMPLES, "child", "mother", "father")) == ["v08", "v09"]
    ch = inh.trio_compound_het(family, SAMPLES, "child", "mother", "father")
    assert ids(ch) == ["v03", "v04", "v05"]
    assert ids(flt.splice_candidates(ch)) == ["v04", "v05"]
    assert ids(flt.best_candidates(ch)) == ["v03", "v04"]
    dom = inh.trio_dominant(family, SAMPLES, "child")
    assert ids(flt.splice_candidates(dom)) == ["v02", "v04", "v05"]
    assert ids(flt.best_candidates(dom)) == ["v01", "v03", "v04", "v06", "v12"]
    assert ids(inh.trio_clinvar(family, SAMPLES, "child")) == ["v08"]


def test_family_models(family):
    aff = ["child", "twin"]
    hom = inh.family_shared_hom(family, SAMPLES, aff)
    assert ids(hom) == ["v08"]
    assert hom.select("calls").first()[0] == ["1/1", "1/1"]
    assert ids(inh.family_shared_het(family, SAMPLES, aff)) == ["v01", "v03", "v04"]
    assert ids(inh.family_clinvar(family, SAMPLES, aff)) == ["v08"]


def test_couple_models(family):
    assert ids(inh.couple_shared_het(family, SAMPLES, "mother", "father")) == ["v08"]
    assert ids(inh.couple_compound_het(family, SAMPLES, "mother", "father")) == ["v03", "v04"]
    assert ids(inh.couple_x_linked(family, SAMPLES, "mother", "father")) == ["v09"]
    assert ids(inh.couple_clinvar(family, SAMPLES, "mother", "father")) == ["v08", "v11"]


def test_sparse_models(family):
    joined = sparse.attach_relatives(family, SAMPLES, "child", "mother", "father")
    assert ids(sparse.sparse_de_novo(joined)) == ["v01", "v02", "v10"]
    assert ids(sparse.sparse_x_linked(joined)) == ["v09"]
    assert ids(sparse.sparse_recessive(joined)) == ["v08", "v09"]
    assert ids(sparse.sparse_compound_het(joined)) == ["v01", "v03", "v04", "v05", "v06", "v07", "v12"]
    # A parent who does not carry the row shows '.'.
    v02 = joined.filter(F.col("vid") == "v02").select("mother_call", "father_call").first()
    assert tuple(v02) == (".", ".")


def test_twin_comparison(family):
    results = sparse.twin_results(family, SAMPLES, ["child", "twin"], "mother", "father")
    disc = sparse.twin_discordant(results, "child", "twin")
    child_dn = disc.filter((F.col("sample_id") == "child") & (F.col("model") == "de_novo"))
    assert ids(child_dn) == ["v02", "v10"]
    conc = sparse.twin_concordant(results, SAMPLES, "child", "twin")
    assert ids(conc.filter(F.col("model") == "de_novo")) == ["v01"]
    assert ids(conc.filter(F.col("model") == "compound_het")) == ["v03", "v04"]


def test_trio_report_tiers(family):
    rep = reports.trio_report(family, SAMPLES, "child", "mother", "father")

    def sel(model, tier):
        return ids(rep.filter((F.col("model") == model) & (F.col("tier") == tier)))

    assert sel("de_novo", "all") == ["v01", "v02", "v10"]
    assert sel("compound_het", "best") == ["v03", "v04"]
    assert sel("dominant", "splice") == ["v02", "v04", "v05"]
    assert sel("clinvar", "all") == ["v08"]
    for model in ("de_novo", "recessive", "compound_het"):
        assert set(sel(model, "best")) <= set(sel(model, "all"))


def test_couple_and_family_reports(family):
    rep = reports.couple_report(family, SAMPLES, "mother", "father")
    got = {(r["model"], r["tier"], r["vid"]) for r in rep.select("model", "tier", "vid").collect()}
    assert ("compound_het", "best", "v03") in got and ("x_linked", "best", "v09") in got
    assert ("clinvar", "all", "v11") in got
    fam = reports.family_report(family, SAMPLES, ["child", "twin"])
    got = {(r["model"], r["tier"], r["vid"]) for r in fam.select("model", "tier", "vid").collect()}
    assert ("shared_hom", "all", "v08") in got and ("shared_het", "best", "v01") in got


def labelled(report, *columns):
    """``(columns, ids)`` with the ids of each group of labels joined by spaces."""
    groups = {}
    for *label, vid in report.select(*columns, "vid").collect():
        groups.setdefault(tuple(label), []).append(vid)
    return {label: " ".join(sorted(vids)) for label, vids in groups.items()}


def test_sparse_trio_report_filters_before_it_matches(family):
    report = reports.sparse_trio_report(family, SAMPLES, "child", "mother", "father")
    # Only v06 of gene GD passes the filters, so GD has no second origin; v12 gives GA one.
    assert labelled(report, "model") == {("de_novo",): "v01", ("x_linked",): "v09", ("recessive",): "v08 v09",
                                         ("compound_het",): "v01 v03 v04 v12"}


def test_twin_report_filters_after_it_matches(family):
    report = reports.twin_report(family, SAMPLES, ["child", "twin"], "mother", "father")
    assert {row.sample_id for row in report.select("sample_id").collect()} == {"child"}
    assert labelled(report, "sharing", "model", "tier") == {
        ("discordant", "de_novo", "all"): "v02 v10", ("discordant", "de_novo", "best"): "v10",
        ("discordant", "x_linked", "all"): "v09", ("discordant", "x_linked", "best"): "v09",
        ("discordant", "recessive", "all"): "v09", ("discordant", "recessive", "best"): "v09",
        ("discordant", "compound_het", "all"): "v01 v05 v06 v07 v12", ("discordant", "compound_het", "best"): "v01 v06 v07 v12",
        ("concordant", "de_novo", "all"): "v01", ("concordant", "de_novo", "best"): "v01",
        ("concordant", "recessive", "all"): "v08", ("concordant", "recessive", "best"): "v08",
        # v04 has no PASS, which this filter asks for.
        ("concordant", "compound_het", "all"): "v03 v04", ("concordant", "compound_het", "best"): "v03"}


def test_case_control_report_tiers(family):
    report = reports.case_control_report(family, SAMPLES, ["child", "twin"])
    # Frequencies and functional classes count, FILTER does not.
    assert labelled(report, "sample_id", "tier") == {(case, tier): "v01 v03 v04 v08" for case in ("child", "twin") for tier in ("all", "best")}


def test_report_columns_are_arranged_by_group(spark):
    columns = ["calls", "pli", "note", "clnsig", "uk10k", "exac03", "obs", "gene", "panels", "qual", "ref", "end", "start", "chrom", "segdup", "func"]
    row = spark.createDataFrame([("0/1", *"abcdefghijklmno")], ", ".join(f"{name} string" for name in columns))
    front, back = ["chrom", "start", "end", "ref", "obs", "func", "gene", "segdup"], ["clnsig", "panels", "pli"]
    assert arrange_report(row).columns == [*front, "exac03", *back, "note", "uk10k", "qual", "calls", "variant_key"]
    old = arrange_report(row, "hg19")
    assert old.columns == [*front, "uk10k", "exac03", *back, "note", "qual", "calls", "variant_key"]
    assert old.first()["variant_key"] == "m-l-j-f"


def test_unknown_sample_raises(family):
    with pytest.raises(ValueError):
        inh.trio_de_novo(family, SAMPLES, "nobody", "mother", "father")
    with pytest.raises(ValueError):
        inh.family_shared_hom(family, SAMPLES, [])
