"""Screens over a whole cohort's genotypes: homozygous stretches, kinship, and genes hit in several families."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.functions.alleles import canonical_chrom
from varloom.functions.genotypes import call_state, genotype_alleles
from varloom.operators.filters import best_condition
from varloom.operators.inheritance import MATERNAL, PATERNAL, de_novo_condition, recessive_condition, trio_origin
from varloom.operators.screening import AUTOSOMES
from varloom.plans.profiles import HG38, Profile
from varloom.plans.sizing import broadcast_measured
from varloom.sources.samples import sample_index

# Bases of a chromosome whose lines of one sample are put in order by one task.
STRETCH = 5_000_000
# Samples whose genotypes are multiplied at once.
SAMPLES_IN_BLOCK = 2048


def homozygosity_runs(records: DataFrame, samples: Sequence[str], least_lines: int = 25) -> DataFrame:
    """Longest series of successive called lines without a heterozygous one, per sample and autosome.

    ``(sample_id, chrom, start, end, n_lines, n_alt)`` for every series of at
    least ``least_lines`` lines. Lines where a sample is not called, or not
    with two alleles, neither end nor lengthen one. Lines are ordered within
    stretches of a chromosome; only the number of heterozygous lines of each
    stretch is needed to join series across them.
    """
    ids = F.array(*map(F.lit, samples))
    alleles = genotype_alleles("call")
    one, other = F.get("alleles", F.lit(0)), F.get("alleles", F.lit(1))
    called = (records.withColumn("chrom", canonical_chrom("chrom")).filter(F.col("chrom").isin(*AUTOSOMES))
              .select("chrom", "pos", "line_no", F.posexplode("calls").alias("at", "call"))
              .select(F.get(ids, F.col("at")).alias("sample_id"), "chrom", "pos", "line_no", alleles.alias("alleles"))
              .filter((F.size("alleles") == 2) & ~F.array_contains("alleles", ".") & F.col("sample_id").isNotNull())
              .select("sample_id", "chrom", "pos", "line_no", F.floor(F.col("pos") / STRETCH).alias("stretch"),
                      (one != other).cast("int").alias("het"), (one != "0").cast("int").alias("alt")))
    whole = ["sample_id", "chrom"]
    in_order = Window.partitionBy(*whole, "stretch").orderBy("pos", "line_no")
    # Lines with equally many heterozygous ones before them belong together.
    pieces = (called.withColumn("before", F.sum("het").over(in_order)).groupBy(*whole, "stretch", "before").agg(
        F.min(F.when(F.col("het") == 0, F.col("pos"))).alias("start"), F.max(F.when(F.col("het") == 0, F.col("pos"))).alias("end"),
        F.count_if(F.col("het") == 0).alias("n_lines"), F.sum(F.when(F.col("het") == 0, F.col("alt"))).alias("n_alt")))
    earlier = Window.partitionBy(*whole).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # A few rows for each sample and chromosome.
    offsets = (called.groupBy(*whole, "stretch").agg(F.sum("het").alias("hets"))
               .select(*whole, "stretch", F.coalesce(F.sum("hets").over(earlier), F.lit(0)).alias("offset")))
    return (pieces.join(offsets, [*whole, "stretch"]).groupBy(*whole, (F.col("offset") + F.col("before")).alias("run"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_lines").alias("n_lines"), F.sum("n_alt").alias("n_alt"))
            .filter(F.col("n_lines") >= least_lines).drop("run"))


def _pair_counts(first: int, second: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts for each pair of a sample of one block and one of another, by products of genotype matrices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            dosages = [batch[side].flatten().to_numpy().reshape(batch.num_rows, -1) for side in ("one", "other")]
            (ref, het, hom, used), (other_ref, other_het, other_hom, other_used) = (
                [(x == 0).astype(np.float32), (x == 1).astype(np.float32), (x == 2).astype(np.float32), (x >= 0).astype(np.float32)]
                for x in dosages)
            # Sums over one batch stay below 2^24, where such numbers are exact.
            counts = np.stack([used.T @ other_used, het.T @ other_het, ref.T @ other_hom + hom.T @ other_ref,
                               het.T @ other_used, used.T @ other_het]).astype(np.int64)
            total = counts if total is None else total + counts
        if total is not None:
            a, b = np.indices(total.shape[1:]).reshape(2, -1)
            kept = a + first < b + second
            names = ("n_lines", "n_both_het", "n_opposite", "het_a", "het_b")
            yield pa.record_batch({"a": (a + first)[kept], "b": (b + second)[kept],
                                   **{name: table.reshape(-1)[kept] for name, table in zip(names, total)}})
    return run


def sample_kinship(records: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Kinship of every pair of samples over the autosomal lines with one ALT where both have two alleles.

    ``(sample_a, sample_b, n_lines, n_both_het, n_opposite, kinship)``, with
    ``sample_a`` first in code-point order. Each task multiplies the genotype
    matrices of its lines and hands on one count per pair; large cohorts are
    multiplied block by block, each pair of blocks in a pass of its own.
    """
    order = sorted(samples)
    usable = records.filter(canonical_chrom("chrom").isin(*AUTOSOMES) & ~F.col("alt").contains(","))

    def dosages(block: Sequence[str]) -> Column:
        places = F.array(*(F.lit(samples.index(sample)) for sample in block))
        return F.transform(places, lambda at: _dosage(F.get("calls", at)))

    parts = []
    for first in range(0, len(order), SAMPLES_IN_BLOCK):
        for second in range(first, len(order), SAMPLES_IN_BLOCK):
            blocks = (order[at:at + SAMPLES_IN_BLOCK] for at in (first, second))
            sides = [dosages(block).alias(name) for block, name in zip(blocks, ("one", "other"))]
            parts.append(usable.select(*sides).mapInArrow(
                _pair_counts(first, second), "a long, b long, n_lines long, n_both_het long, n_opposite long, het_a long, het_b long"))
    names = ("n_lines", "n_both_het", "n_opposite", "het_a", "het_b")
    counts = reduce(DataFrame.unionByName, parts).groupBy("a", "b").agg(*(F.sum(name).alias(name) for name in names))
    # Pairs without a usable line are listed too.
    last = len(order) - 1
    pairs = records.sparkSession.range(last).select(F.col("id").alias("a"), F.explode(F.sequence(F.col("id") + 1, F.lit(last))).alias("b"))
    known = pairs.join(counts, ["a", "b"], "left").select("a", "b", *(F.coalesce(name, F.lit(0)).alias(name) for name in names))
    ids = F.array(*map(F.lit, order))
    kinship = F.try_divide(F.col("n_both_het") - 2 * F.col("n_opposite"), F.col("het_a") + F.col("het_b"))
    return known.select(F.get(ids, F.col("a")).alias("sample_a"), F.get(ids, F.col("b")).alias("sample_b"), *names[:3], kinship.alias("kinship"))


def _dosage(call: Column) -> Column:
    """Copies of the only ALT in a call of two alleles, each 0 or 1; -1 for any other call."""
    alleles = genotype_alleles(call)
    fits = (F.size(alleles) == 2) & F.forall(alleles, lambda allele: allele.isin("0", "1"))
    return F.when(fits, F.size(F.filter(alleles, lambda allele: allele == "1"))).otherwise(-1).cast("tinyint")


def recurrent_candidate_genes(report: DataFrame, samples: Sequence[str], trios: Sequence[tuple[str, str, str]],
                              families: dict[str, str], profile: Profile = HG38, least_families: int = 2) -> DataFrame:
    """Genes with best candidates in children of several families: ``(gene, families, n_children, models, n_variants)``.

    A row is a candidate of a trio if it passes ``profile`` and is de novo,
    recessive, or one of the hits that a gene has from both parents. ``trios``
    lists ``(child, mother, father)`` and ``families`` the family of each child.
    """
    members = F.array(*(F.struct(F.lit(child).alias("child"), F.lit(families[child]).alias("family"), *(
        F.lit(sample_index(samples, person)).alias(role) for person, role in zip((child, mother, father), "cmf")))
        for child, mother, father in trios if families.get(child) is not None))
    best = report.filter(best_condition(profile) & F.col("gene").isNotNull() & (F.col("gene") != "."))
    each = best.select("gene", "calls", "alt_index", F.struct("chrom", "start", "end", "ref", "obs").alias("variant"), F.inline(members))
    child, mother, father = (call_state(F.get("calls", F.col(role)), F.col("alt_index")) for role in "cmf")
    states = each.select("gene", "variant", "child", "family", child.alias("c"), mother.alias("m"), father.alias("f"))
    people = F.col("c"), F.col("m"), F.col("f")
    models = {"de_novo": de_novo_condition(*people), "recessive": recessive_condition(*people)}
    alone = [F.when(condition, F.lit(model)) for model, condition in models.items()]
    rows = states.select("gene", "variant", "child", "family", trio_origin(*people, with_de_novo=False).alias("origin"),
                         F.explode_outer(F.array_compact(F.array(*alone))).alias("model"))
    inherited = rows.filter(F.col("origin").isNotNull())
    both = (inherited.groupBy("gene", "child").agg(*(F.max(F.col("origin") == origin).alias(origin) for origin in (MATERNAL, PATERNAL)))
            .filter(F.col(MATERNAL) & F.col(PATERNAL)).select("gene", "child"))
    pairs = inherited.join(broadcast_measured(both), ["gene", "child"], "left_semi").withColumn("model", F.lit("compound_het"))
    candidates = rows.filter(F.col("model").isNotNull()).unionByName(pairs)
    return (candidates.groupBy("gene").agg(
        F.sort_array(F.collect_set("family")).alias("families"), F.count_distinct("child").alias("n_children"),
        F.sort_array(F.collect_set("model")).alias("models"), F.count_distinct("variant").alias("n_variants"))
        .filter(F.size("families") >= least_families))
