"""Sinks round-trip through fresh folders; the ingest stream survives a restart."""

import os

from varloom.jobs import io
from varloom.sinks import tables as sinks
from varloom.sources.vcf import read_vcf
from varloom.streaming import ingest


def test_report_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "1", None, ["a", "b"]), (2, "X", "v", None)],
                               "row_no long, chrom string, gene string, names array<string>")
    path = os.path.join(scratch, "report")
    sinks.write_report(df, path)
    back = sinks.read_written_report(spark, path, "row_no long, chrom string, gene string, names string")
    rows = sorted(tuple(r) for r in back.collect())
    assert rows == [(1, "1", None, "a,b"), (2, "X", "v", None)]
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert "\t.\t" in text or text.rstrip().endswith(".")


def test_per_sample_folders(spark, scratch):
    df = spark.createDataFrame([("S1", 1, "0/1"), ("S2", 1, "1/1"), ("S1", 2, "1/1")],
                               "sample_id string, row_no long, call string")
    path = os.path.join(scratch, "per_sample")
    sinks.write_per_sample(df, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("sample_id=")) == ["sample_id=S1", "sample_id=S2"]
    assert spark.read.parquet(path).count() == 3


def test_read_vcf_text(spark, scratch):
    # A made-up two-sample VCF with one short line that must go to quarantine.
    path = os.path.join(scratch, "cohort.vcf")
    with open(path, "w") as f:
        f.write("##fileformat=VCFv4.2\n")
        f.write("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2\n")
        f.write("chr1\t100\t.\tA\tG,T\t50\tPASS\tAC=1\tGT\t0/1\t1|2\n")
        f.write("1\t200\trs1\tC\tA\t.\t.\t.\tGT\t0/0\n")
    sites, quarantine, samples = read_vcf(spark, path)
    assert samples == ["S1", "S2"]
    s = sites.collect()
    assert len(s) == 1 and s[0]["chrom"] == "1" and s[0]["alts"] == ["G", "T"]
    assert [c["alleles"] for c in s[0]["calls"]] == [[0, 1], [1, 2]]
    assert s[0]["calls"][1]["phased"] is True
    assert quarantine.count() == 1


def test_sample_vcf_lines(spark, sf001):
    from varloom.jobs.common import table
    from varloom.sources.samples import header_samples
    header = table(spark, sf001, "vcf_header")
    lines = io.sample_vcf_lines(header, table(spark, sf001, "vcf_records"), header_samples(header), "F01-1")
    rows = lines.orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    chrom_line = [r["text"] for r in rows if r["text"].startswith("#CHROM")][0]
    assert chrom_line.split("\t")[-1] == "F01-1" and len(chrom_line.split("\t")) == 10


def test_stream_restart_without_loss_or_repeats(spark, sf001, scratch):
    from varloom.jobs.common import table
    from varloom.sources.samples import header_samples
    records = table(spark, sf001, "vcf_records")
    samples = header_samples(table(spark, sf001, "vcf_header"))
    src = os.path.join(scratch, "incoming")
    parts = records.randomSplit([1.0, 1.0, 1.0], seed=7)
    parts[0].write.parquet(os.path.join(src, "p0"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)

    def publish(name):
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, name, f), os.path.join(flat, f"{name}-{f}"))

    publish("p0")
    ingest.start_ingest(spark, flat, records.schema, samples, out, ckpt).awaitTermination()
    first = ingest.distinct_records(spark, out).count()
    parts[1].write.parquet(os.path.join(src, "p1"))
    parts[2].write.parquet(os.path.join(src, "p2"))
    publish("p1")
    publish("p2")
    ingest.start_ingest(spark, flat, records.schema, samples, out, ckpt).awaitTermination()
    ingest.start_ingest(spark, flat, records.schema, samples, out, ckpt).awaitTermination()
    got = ingest.distinct_records(spark, out)
    want = ingest.batch_distinct_records(records, len(samples))
    assert first <= got.count()
    cols = ["line_no", "chrom", "pos", "ref", "n_calls"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    assert got.select("line_no").distinct().count() == got.count()



def test_write_vcf_text_parts_concatenate_in_order(spark, scratch):
    # Made-up numbered lines, shuffled, so the writer has to restore the order.
    n = 2000
    df = spark.createDataFrame([(i, f"line {i}") for i in range(n, 0, -1)], "seq long, text string")
    path = os.path.join(scratch, "sample_vcf")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sinks.write_vcf_text(df.repartition(7), path)
    finally:
        spark.conf.set(key, before)
    parts = sinks.read_vcf_parts(spark, path)
    assert len(parts) > 1
    text = []
    for p in parts:
        with open(p.removeprefix("file:")) as f:
            text += f.read().splitlines()
    assert text == [f"line {i}" for i in range(1, n + 1)]


def test_per_sample_writer_splits_a_hot_sample(spark, scratch):
    # Made-up long table: one sample holds most rows.
    rows = [("HOT", i, "0/1") for i in range(3000)] + [("S2", i, "1/1") for i in range(20)]
    df = spark.createDataFrame(rows, "sample_id string, row_no long, call string")
    path = os.path.join(scratch, "hot")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sinks.write_per_sample(df, path)
    finally:
        spark.conf.set(key, before)
    hot_files = [f for f in os.listdir(os.path.join(path, "sample_id=HOT")) if f.endswith(".parquet")]
    assert len(hot_files) > 1
    back = spark.read.parquet(path)
    assert back.count() == len(rows)
    assert back.filter("sample_id = 'HOT'").select("row_no").distinct().count() == 3000
