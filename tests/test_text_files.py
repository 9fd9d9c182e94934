"""Folders of text files; all lines are made up for the tests."""

import os

import pytest

from varloom.sources.lines import numbered_lines
from varloom.sources.text_files import REPORT_NAMES, read_bed_files, read_hit_files, read_report_files


def _write(folder, files):
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write("".join(f"{line}\n" for line in lines))


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_of_files_split_over_tasks(spark, scratch, small_blocks):
    sizes = {"b.txt": 3000, "a.txt": 7, "c.txt": 1, "d.txt": 900}
    _write(scratch, {name: [f"{name} {i}" for i in range(1, n + 1)] for name, n in sizes.items()})
    assert spark.read.text(scratch).rdd.getNumPartitions() > 5
    rows = sorted(numbered_lines(spark, scratch).collect(), key=lambda r: r.line_no)
    expected = [(name, i) for name in sorted(sizes) for i in range(1, sizes[name] + 1)]
    assert [(r.source_file, r.file_line, r.line_no, r.text) for r in rows] == [
        (name, i, n, f"{name} {i}") for n, (name, i) in enumerate(expected, 1)]


def test_hit_files(spark, scratch):
    _write(scratch, {"hg38_x_dropped": ["x\t0.1\t1\t5\t5\tA\tG", "y\t\t1\t5\t5\tA\t-"], "hg38_z_filtered": ["no hit"], "run.log": ["done"]})
    rows = sorted(tuple(r) for r in read_hit_files(spark, scratch).collect())
    assert rows == [("hg38_x_dropped", 1, "x", "0.1", "1", 5, 5, "A", "G"), ("hg38_x_dropped", 2, "y", None, "1", 5, 5, "A", "-")]
    _write(scratch, {"hg38_bad_dropped": ["x\t0.1\t1\t5\t5\tA\tG", "x\t0.1\t1"]})
    with pytest.raises(Exception, match="malformed hit in hg38_bad_dropped, line 2"):
        read_hit_files(spark, scratch).collect()


def test_bed_files(spark, scratch):
    _write(scratch, {"panel+ one.bed": ["track name=x", "# note", "chr1\t9\t20\t Gene A \t.", "chrM\t0\t1"],
                     "scores.bed": ["2\t5\t6\t.\t1.5", "2\t5\t6\t.\t1.5\tmore"]})
    rows = sorted((tuple(r) for r in read_bed_files(spark, scratch).collect()), key=str)
    assert rows == [("panel+ one", "1", 10, 20, "Gene A", None), ("panel+ one", "MT", 1, 1, None, None),
                    ("scores", "2", 6, 6, None, 1.5), ("scores", "2", 6, 6, None, 1.5)]


def _report(samples, gene_header, calls, gene="G1"):
    names = [known[0] if column != "gene" else gene_header for column, known in REPORT_NAMES.items()]
    values = {"chr": "1", "start": "7", "end": "7", "ref": "A", "obs": "G", gene_header: gene, "#CHROM": "chr1", "POS": "7", "QUAL": ".",
              "REF": "A", "ALT": "G,T", "INFO": 'x="1"', "FORMAT": "GT"}
    return ["\t".join([*names, *samples, "key"]), "\t".join([*(values.get(name, ".") for name in names), *calls, "1-7-A-G"])]


def test_report_files_with_their_own_headers(spark, scratch):
    _write(scratch, {"a.tsv": _report(["S1", "S2"], "Gene.refGene", ["0/1", "./."]), "b.tsv": _report(["S3", "S2"], "Gene.gene", ["1/1", "0/0"], "")})
    rows = sorted(read_report_files(spark, scratch).collect(), key=lambda r: r.calls[0])
    assert [(r.gene, r.func, r.ref, r.vcf_ref, r.vcf_pos, r.qual, r.info, r.variant_key) for r in rows] == [
        ("G1", None, "A", "A", 7, None, 'x="1"', "1-7-A-G"), (None, None, "A", "A", 7, None, 'x="1"', "1-7-A-G")]
    assert [[tuple(call) for call in r.calls] for r in rows] == [[("S1", "0/1"), ("S2", "./.")], [("S2", "0/0"), ("S3", "1/1")]]
    assert {tuple(r.calls[0]) for r in read_report_files(spark, scratch, ["S2"]).collect()} == {("S2", "./."), ("S2", "0/0")}
    with pytest.raises(Exception, match="b.tsv has no column for S1"):
        read_report_files(spark, scratch, ["S1"]).collect()
    _write(scratch, {"c.tsv": [*_report(["S1"], "Gene.gene", ["0/1"]), "1\t2"]})
    with pytest.raises(Exception, match="malformed report line in c.tsv, line 3"):
        read_report_files(spark, scratch).collect()
