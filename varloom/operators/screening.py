"""Cohort screens: pedigree checks, gene burden, carriers of chosen alleles.

Sample lists and trios come from the header and the pedigree, so they are
bounded by the number of sequenced samples and enter the plans as literals.
Variant rows are reduced to small counts or flags before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import IDENTITY, canonical_chrom
from varloom.functions.genotypes import call_state, genotype_alleles, state_is_carrier
from varloom.functions.values import is_pathogenic
from varloom.operators.cohort import carriers_long
from varloom.operators.filters import best_condition
from varloom.plans.profiles import HG38, Profile
from varloom.plans.sizing import broadcast_measured
from varloom.sources.samples import sample_index

AUTOSOMES = tuple(str(n) for n in range(1, 23))


def check_pedigrees(records: DataFrame, samples: Sequence[str],
                    trios: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per ``(child, mother, father)``: autosomal lines tested and lines that contradict the parents.

    A line is tested where all three have two called alleles. It is an error
    if the child's alleles cannot be one from each parent. A trio without
    tested lines has a null rate.
    """
    spark = records.sparkSession
    listed = [(c, f, m, sample_index(samples, c), sample_index(samples, f), sample_index(samples, m))
              for c, m, f in trios]
    members = spark.createDataFrame(
        listed, "sample_id string, father_id string, mother_id string, ci int, fi int, mi int")
    if not listed:
        counts = members.select("sample_id", F.lit(0).alias("n_tested"), F.lit(0).alias("n_errors"))
    else:
        each = records.filter(canonical_chrom("chrom").isin(*AUTOSOMES)).select("calls", F.inline(F.array(*(
            F.struct(F.lit(c).alias("sample_id"), F.lit(ci).alias("ci"), F.lit(fi).alias("fi"), F.lit(mi).alias("mi"))
            for c, _, _, ci, fi, mi in listed))))
        child, father, mother = (genotype_alleles(F.get("calls", F.col(i))) for i in ("ci", "fi", "mi"))
        genotypes = each.select("sample_id", child.alias("c"), father.alias("f"), mother.alias("m"))
        complete = F.lit(True)
        for person in ("c", "f", "m"):
            complete = complete & (F.size(person) == 2) & ~F.array_contains(person, ".")
        one, other = F.get("c", F.lit(0)), F.get("c", F.lit(1))
        inherited = ((F.array_contains("f", one) & F.array_contains("m", other))
                     | (F.array_contains("f", other) & F.array_contains("m", one)))
        counts = genotypes.filter(complete).groupBy("sample_id").agg(
            F.count(F.lit(1)).alias("n_tested"), F.count_if(~inherited).alias("n_errors"))
    tested = F.coalesce("n_tested", F.lit(0)).cast("long")
    errors = F.coalesce("n_errors", F.lit(0)).cast("long")
    # One row per trio.
    return members.join(F.broadcast(counts), "sample_id", "left").select(
        "sample_id", "father_id", "mother_id", tested.alias("n_tested"), errors.alias("n_errors"),
        F.when(tested > 0, errors / tested).alias("error_rate"))


def _log_choose(n: Column, k: Column) -> Column:
    """Logarithm of the number of ways to choose ``k`` of ``n``."""
    return F.aggregate(F.sequence(F.lit(0), k), F.lit(0.0), lambda total, i: total + F.when(
        i > 0, F.log((n - k + i) / i)).otherwise(F.lit(0.0)))


def fisher_greater(case_carriers: Column, control_carriers: Column, cases: int, controls: int) -> Column:
    """One-sided Fisher exact probability of at least so many carriers among the cases.

    The first term of the hypergeometric tail comes from logarithms, and each
    later one from the term before it.
    """
    a, carriers = case_carriers.cast("int"), (case_carriers + control_carriers).cast("int")
    first = F.exp(_log_choose(F.lit(cases), a) + _log_choose(F.lit(controls), carriers - a)
                  - _log_choose(F.lit(cases + controls), carriers))
    start = F.struct(first.alias("term"), F.lit(0.0).alias("total"))
    tail = F.aggregate(
        F.sequence(a, F.least(F.lit(cases), carriers)), start,
        lambda sums, i: F.struct(
            (sums["term"] * (cases - i) * (carriers - i) / ((i + 1) * (controls - carriers + i + 1))).alias("term"),
            (sums["total"] + sums["term"]).alias("total")),
        lambda sums: sums["total"])
    return F.least(tail, F.lit(1.0))


def gene_burden(report: DataFrame, samples: Sequence[str], cases: Sequence[str], controls: Sequence[str],
                profile: Profile = HG38) -> DataFrame:
    """Per gene, how many cases and controls carry a candidate of ``profile``, with Fisher's exact test.

    A sample counts once per gene however many rows it carries, so a gene
    with very many rows still gives one row per sample after the first stage.
    """
    used = report.filter(best_condition(profile) & F.col("gene").isNotNull() & (F.col("gene") != "."))
    carriers = carriers_long(used, samples, [*cases, *controls], key="gene").distinct()
    is_case = F.col("sample_id").isin(*cases)
    counts = carriers.groupBy("gene").agg(F.count_if(is_case).alias("n_cases"), F.count_if(~is_case).alias("n_controls"))
    return counts.withColumn("p_value", fisher_greater(F.col("n_cases"), F.col("n_controls"), len(cases), len(controls)))


def newly_pathogenic(database: DataFrame) -> DataFrame:
    """Identities that the newest release calls pathogenic and their latest earlier one did not.

    ``database`` holds the rows of all releases. Identities missing from the
    newest release are left out; ``old_clnsig`` is null without an earlier
    record or label.
    """
    newest = database.agg(F.max("release")).first()[0]
    is_new = F.col("release") == F.lit(newest)
    # The label is wrapped, as a winning record may have none.
    label, place = F.struct("clnsig"), F.struct("release", "line_no")
    labels = database.groupBy(*IDENTITY).agg(
        F.max_by(label, F.when(is_new, place))["clnsig"].alias("new_clnsig"),
        F.max_by(label, F.when(~is_new, place))["clnsig"].alias("old_clnsig"))
    return labels.filter(is_pathogenic("new_clnsig") & ~is_pathogenic("old_clnsig"))


def carriers_of(alleles: DataFrame, samples: Sequence[str], chosen: DataFrame) -> DataFrame:
    """Distinct ``(sample_id, identity, ...)`` of the samples that carry an allele of ``chosen``.

    ``alleles`` are normalised VCF alleles with ``alt_index`` and ``calls``;
    ``chosen`` holds one row per identity, whose other columns are kept. Calls
    are looked at only on matching lines.
    """
    values = [c for c in chosen.columns if c not in IDENTITY]
    ids = F.array(*map(F.lit, samples))
    each = (alleles.join(broadcast_measured(chosen), IDENTITY)
            .select(*IDENTITY, *values, "alt_index", F.posexplode("calls").alias("_place", "_call")))
    carried = each.filter(state_is_carrier(call_state("_call", F.col("alt_index"))))
    return carried.select(F.get(ids, F.col("_place")).alias("sample_id"), *IDENTITY, *values).distinct()
