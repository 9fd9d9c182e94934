"""The cohort's VCF split into one per sample."""

import math
import os
from decimal import Decimal

import pytest

from varloom.jobs.io import split_cohort_vcf
from varloom.sinks.tables import read_vcf_parts


def plain_number(value):
    if value is None or not math.isfinite(value):
        return "."
    text = format(Decimal(repr(value)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def plain_vcfs(header, records):
    names = next(row.text for row in header if row.text.startswith("#CHROM")).split("\t")
    files = {}
    for at, sample in enumerate(names[9:]):
        lines = [row.text for row in sorted(header) if row.text.startswith("##")] + ["\t".join([*names[:9], sample])]
        for row in records:
            if row.calls is None or len(row.calls) != len(names) - 9:
                continue
            call = row.calls[at]
            if any(allele.isdigit() and int(allele) > 0 for allele in call.split(":")[0].replace("|", "/").split("/")):
                lines.append("\t".join([row.chrom, str(row.pos), row.vid, row.ref, row.alt, plain_number(row.qual), row.filter, row.info, row.format, call]))
        files[sample] = lines
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_sample_gets_its_own_lines(spark, data_root, folder, scratch):
    data = os.path.join(data_root, folder)
    header = spark.read.parquet(f"{data}/vcf_header.parquet").collect()
    records = spark.read.parquet(f"{data}/vcf_records.parquet").orderBy("line_no").collect()
    expected = plain_vcfs(header, records)
    path = os.path.join(scratch, "vcfs")
    found = {}
    for row in split_cohort_vcf(spark, data, path).orderBy("sample_id", "seq").collect():
        found.setdefault(row.sample_id, []).append(row.text)
        assert row.seq == len(found[row.sample_id])
    assert found == expected
    sample = next(iter(expected))
    text = [line for part in read_vcf_parts(spark, f"{path}/sample_id={sample}") for line in open(part.removeprefix("file:"), encoding="utf-8").read().splitlines()]
    assert text == expected[sample]
    wrong = sum(row.calls is None or len(row.calls) != len(expected) for row in records)
    assert spark.read.parquet(f"{path}-rejected").count() == wrong
