"""Cohort screens against plain recomputations over the test cohort."""

import os
from collections import defaultdict
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.jobs import screening
from varloom.jobs.common import report_and_samples
from varloom.operators import relatedness
from varloom.plans.reports import trio_report
from varloom.sources.samples import header_samples, sequenced_trios

AUTOSOMES = {str(n) for n in range(1, 23)}


@pytest.fixture(params=["sf0.01", "odd"])
def cohort(spark, data_root, request):
    data = os.path.join(data_root, request.param)
    samples = header_samples(spark.read.parquet(f"{data}/vcf_header.parquet"))
    lines = [row for row in spark.read.parquet(f"{data}/vcf_records.parquet").collect() if row.chrom.removeprefix("chr") in AUTOSOMES]
    return data, samples, sorted(lines, key=lambda row: (row.pos, row.line_no))


def genotype(row, at):
    return row.calls[at].split(":")[0].replace("|", "/").split("/") if at < len(row.calls) else []


def test_homozygosity_runs(spark, cohort, monkeypatch):
    monkeypatch.setattr(relatedness, "STRETCH", 10_000)
    data, samples, lines = cohort
    runs, now = [], defaultdict(list)
    for row in lines:
        for at, sample in enumerate(samples):
            alleles, key = genotype(row, at), (sample, row.chrom.removeprefix("chr"))
            if len(alleles) == 2 and "." not in alleles:
                if alleles[0] == alleles[1]:
                    now[key].append((row.pos, alleles[0] != "0"))
                else:
                    runs.append((key, now.pop(key, [])))
    expected = sorted((*key, run[0][0], run[-1][0], len(run), sum(alt for _, alt in run)) for key, run in [*runs, *now.items()] if len(run) >= 8)
    assert expected
    assert sorted(tuple(row) for row in screening.homozygosity_runs(spark, data, 8).collect()) == expected


@pytest.mark.parametrize("block", [2048, 7])
def test_kinship(spark, cohort, monkeypatch, block):
    monkeypatch.setattr(relatedness, "SAMPLES_IN_BLOCK", block)
    data, samples, lines = cohort
    found = {(r.sample_a, r.sample_b): (r.n_lines, r.n_both_het, r.n_opposite, r.kinship) for r in screening.sample_kinship(spark, data).collect()}
    counts = {pair: [0, 0, 0, 0] for pair in combinations(sorted(samples), 2)}
    for row in lines:
        if "," in row.alt:
            continue
        dosage = {sample: sum(map(int, alleles)) for at, sample in enumerate(samples)
                  if len(alleles := genotype(row, at)) == 2 and set(alleles) <= {"0", "1"}}
        for a, b in combinations(sorted(dosage), 2):
            x, y, tally = dosage[a], dosage[b], counts[a, b]
            tally[0] += 1
            tally[1] += x == y == 1
            tally[2] += abs(x - y) == 2
            tally[3] += (x == 1) + (y == 1)
    assert found == {pair: (n, both, opposite, (both - 2 * opposite) / hets if hets else None) for pair, (n, both, opposite, hets) in counts.items()}


def test_recurrent_genes_match_the_trio_reports(spark, sf001):
    report, samples = report_and_samples(spark, sf001)
    pedigree = spark.read.parquet(f"{sf001}/cohort_samples.parquet")
    family = {row.sample_id: row.family_id for row in pedigree.collect()}
    reports = [trio_report(report, samples, child, mother, father).filter("tier = 'best' and model in ('de_novo', 'recessive', 'compound_het')")
               .select("gene", F.lit(family[child]), F.lit(child), "model", F.struct("chrom", "start", "end", "ref", "obs"))
               for child, mother, father in sequenced_trios(pedigree, samples)]
    genes = defaultdict(list)
    for gene, *hit in reduce(DataFrame.union, reports).collect():
        genes[gene].append(hit)
    expected = {}
    for gene, hits in genes.items():
        families, children, models, variants = (sorted(set(values)) for values in zip(*hits))
        expected[gene] = families, len(children), models, len(variants)
    expected.pop(".", None)
    assert len(expected) > 5
    for least in (1, 2):
        found = {row.gene: tuple(row)[1:] for row in screening.recurrent_candidate_genes(spark, sf001, least).collect()}
        assert found == {gene: values for gene, values in expected.items() if len(values[0]) >= least}
