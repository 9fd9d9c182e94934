"""Gene-model rules worked by hand on a small made-up transcript set.

Chromosome 1 holds (all made up for the test):

* ``TP`` of gene ``GP``, plus strand, 1000-2000, exons 1000-1100, 1500-1598,
  1900-2000, CDS 1050-1950 (201 coding bases: ATG, 65 x TCA, TAA);
* ``TM`` of gene ``GM``, minus strand, 5000-6000, exons 5000-5100, 5900-6000,
  CDS 5050-5950 (102 coding bases: ATG, 32 x TCA, TAA, read from 5950 down);
* ``TN`` of gene ``GN``, non-coding, plus strand, 8000-9000, exons 8000-8100
  and 8900-9000.

Chromosome 3 holds ``TQ`` of gene ``GQ`` (non-coding, 50000-51000); chromosome 2
has no transcripts.
"""

import pytest

from varloom.operators import genes

TX_SCHEMA = ("transcript_id string, gene string, chrom string, strand string, start long, end long, "
             "cds_start long, cds_end long, exons array<struct<start:long,end:long>>, "
             "cds_sequence string")
ALLELE_SCHEMA = "chrom string, start long, end long, ref string, alt string"


@pytest.fixture(scope="module")
def transcripts(spark):
    rows = [
        ("TP", "GP", "chr1", "+", 1000, 2000, 1050, 1950,
         [(1000, 1100), (1500, 1598), (1900, 2000)], "ATG" + "TCA" * 65 + "TAA"),
        ("TM", "GM", "chr1", "-", 5000, 6000, 5050, 5950,
         [(5000, 5100), (5900, 6000)], "ATG" + "TCA" * 32 + "TAA"),
        ("TN", "GN", "chr1", "+", 8000, 9000, None, None, [(8000, 8100), (8900, 9000)], None),
        ("TQ", "GQ", "chr3", "+", 50000, 51000, None, None, [(50000, 51000)], None),
    ]
    return spark.createDataFrame(rows, TX_SCHEMA)


def _snv(pos, ref="A", alt="G", chrom="1"):
    return (chrom, pos, pos, ref, alt)


CONTEXT_CASES = [
    (1050, "exonic", "GP", "."),
    (1020, "UTR5", "GP", "."),
    (1960, "UTR3", "GP", "."),
    (1101, "splicing", "GP", "."),
    (1499, "splicing", "GP", "."),
    (1103, "intronic", "GP", "."),
    (1300, "intronic", "GP", "."),
    (500, "upstream", "GP", "."),
    (2500, "downstream", "GP", "."),
    (6500, "upstream", "GM", "."),
    (4500, "downstream", "GM", "."),
    (8050, "ncRNA_exonic", "GN", "."),
    (8101, "ncRNA_splicing", "GN", "."),
    (8500, "ncRNA_intronic", "GN", "."),
    (3500, "intergenic", "GP;GM", "dist=1500;dist=1500"),
    (10, "upstream", "GP", "."),
    (20000, "intergenic", "GN;NONE", "dist=11000;dist=NONE"),
]
OTHER_CHROM_CASES = [
    ("3", 100, "intergenic", "NONE;GQ", "dist=NONE;dist=49900"),
    ("2", 100, "intergenic", "NONE;NONE", "dist=NONE;dist=NONE"),
]


def test_gene_context_classes(spark, transcripts):
    rows = [_snv(p) for p, *_ in CONTEXT_CASES] + [_snv(p, chrom=c) for c, p, *_ in OTHER_CHROM_CASES]
    alleles = spark.createDataFrame(rows, ALLELE_SCHEMA)
    got = {(r["chrom"], r["start"]): (r["func"], r["gene"], r["gene_detail"])
           for r in genes.annotate_gene_context(alleles, transcripts).collect()}
    want = {("1", p): (f, g, d) for p, f, g, d in CONTEXT_CASES}
    want.update({(c, p): (f, g, d) for c, p, f, g, d in OTHER_CHROM_CASES})
    assert got == want


def test_gene_context_one_row_per_allele_with_repeats(spark, transcripts):
    rows = [_snv(1050), _snv(1050), _snv(1050, "A", "T"), _snv(3500)]
    alleles = spark.createDataFrame(rows, ALLELE_SCHEMA)
    assert genes.annotate_gene_context(alleles, transcripts).count() == 4


def test_half_given_coding_region_counts_as_none(spark):
    """Made-up transcript whose coding region has a start and no end."""
    half = spark.createDataFrame([("TH", "GH", "1", "+", 100, 200, 120, None, [(100, 200)], None)], TX_SCHEMA)
    row = genes.annotate_gene_context(spark.createDataFrame([_snv(150)], ALLELE_SCHEMA), half).first()
    assert (row.func, row.gene) == ("ncRNA_exonic", "GH")
