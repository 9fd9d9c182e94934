"""Cohort-level operators: allele fractions, case/control contrast, key sets.

Per-sample work reads calls by header position wherever the samples are known
in advance, so it stays a projection. Where every sample is involved the
calls are exploded and filtered to carriers in the same stage, so only
carrier calls (a small share at cohort scale) reach a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.plans.sizing import broadcast_measured
from varloom.functions.alleles import IDENTITY, variant_key
from varloom.functions.genotypes import (call_state, genotype_alleles, row_genotype_alleles,
                                         state_is_absent, state_is_carrier, state_is_het)
from varloom.functions.values import is_pathogenic
from varloom.operators.reshape import split_alleles
from varloom.sources.samples import sample_index, sample_indices


def cohort_allele_fraction(records: DataFrame, calls: str = "calls") -> DataFrame:
    """Per (line, ALT): called copies of the ALT over all called alleles; null if none.

    The genotypes of a line are split once; each ALT's copies are counted
    with ``array_remove`` on that array.
    """
    all_alleles = row_genotype_alleles(calls)
    lines = records.select("line_no", "alt",
                           F.array_remove(all_alleles, ".").alias("_called"))
    alts = split_alleles(lines, keep=("line_no", "_called"))
    called = F.size("_called")
    copies = called - F.size(F.array_remove("_called", F.col("alt_index").cast("string")))
    return alts.select("line_no", "alt_index",
                       F.when(called > 0, copies / called).cast("double").alias("allele_fraction"))


def _unordered(call: Column) -> Column:
    """Genotype with phase dropped and alleles in a fixed order; null if any allele is ``.``."""
    alleles = genotype_alleles(call)
    full = F.size(F.array_remove(alleles, ".")) == F.size(alleles)
    return F.when(full, F.array_join(F.array_sort(alleles), "/"))


def contrast_cases_controls(records: DataFrame, samples: Sequence[str], cases: Sequence[str],
                            controls: Sequence[str], calls: str = "calls") -> DataFrame:
    """Lines where some case has a called genotype that no control has, ignoring phase."""
    ci = sample_indices(samples, cases)
    ni = sample_indices(samples, controls)
    case_gts = F.filter(F.array(*[_unordered(F.get(F.col(calls), i)) for i in ci]),
                        lambda g: g.isNotNull())
    control_gts = F.array(*[F.coalesce(_unordered(F.get(F.col(calls), i)), F.lit("."))
                            for i in ni])
    return records.filter(F.size(F.array_except(case_gts, control_gts)) > 0)


def carriers_long(df: DataFrame, samples: Sequence[str], members: Sequence[str],
                  key: str = "row_no", extra: Sequence[str] = ()) -> DataFrame:
    """``(sample_id, key, extra...)`` for each listed sample that carries the row's allele."""
    idx = sample_indices(samples, members)
    per = F.array(*[F.struct(F.lit(s).alias("sample_id"),
                             call_state(F.get(F.col("calls"), i), F.col("alt_index")).alias("st"))
                    for s, i in zip(members, idx)])
    return (df.select(key, *extra, F.explode(per).alias("_m"))
            .filter(state_is_carrier(F.col("_m.st")))
            .select(F.col("_m.sample_id").alias("sample_id"), key, *extra))


def intersect_affected(df: DataFrame, samples: Sequence[str], members: Sequence[str],
                       key_col: str = "variant_key", key: str = "row_no",
                       alt: str = "obs") -> DataFrame:
    """Each member's carrier rows whose variant key is carried by every member."""
    keyed = df.withColumn(key_col, variant_key("chrom", "start", "ref", alt))
    long = carriers_long(keyed, samples, members, key, (key_col,))
    n = len(set(members))
    keys = (long.groupBy(key_col).agg(F.count_distinct("sample_id").alias("_n"))
            .filter(F.col("_n") == n).select(key_col))
    return long.join(keys, key_col, "left_semi")


def twin_key_flags(df: DataFrame, samples: Sequence[str], a: str, b: str,
                   key_col: str = "variant_key") -> DataFrame:
    """Per distinct key: whether each of two samples carries it in some row."""
    sa = call_state(F.get(F.col("calls"), sample_index(samples, a)), F.col("alt_index"))
    sb = call_state(F.get(F.col("calls"), sample_index(samples, b)), F.col("alt_index"))
    keyed = df.select(variant_key("chrom", "start", "ref", "obs").alias(key_col),
                      state_is_carrier(sa).alias("_a"), state_is_carrier(sb).alias("_b"))
    return (keyed.filter(F.col("_a") | F.col("_b")).groupBy(key_col)
            .agg(F.bool_or("_a").alias("in_a"), F.bool_or("_b").alias("in_b")))


def shared_keys(df: DataFrame, samples: Sequence[str], a: str, b: str) -> DataFrame:
    """Distinct keys carried by both samples (a key repeated in one counts once)."""
    f = twin_key_flags(df, samples, a, b)
    return f.filter(F.col("in_a") & F.col("in_b")).select("variant_key")


def discordant_keys(df: DataFrame, samples: Sequence[str], a: str, b: str) -> DataFrame:
    """Distinct keys carried by exactly one sample, with that sample as ``carrier``."""
    f = twin_key_flags(df, samples, a, b)
    return (f.filter(F.col("in_a") != F.col("in_b"))
            .select("variant_key", F.when(F.col("in_a"), F.lit(a)).otherwise(F.lit(b)).alias("carrier")))


def all_trios_de_novo(df: DataFrame, samples: Sequence[str],
                      trios: Sequence[tuple[str, str, str]]) -> DataFrame:
    """De novo rows for every ``(child, mother, father)`` trio.

    Each row is repeated per trio, not per sample, and the three calls are
    read from it by their header positions; nothing is joined or shuffled.
    """
    rows = [(c, sample_index(samples, c), sample_index(samples, m), sample_index(samples, f))
            for c, m, f in trios]
    if not rows:
        raise ValueError("no fully sequenced trio")
    members = F.array(*(F.struct(F.lit(child).alias("sample_id"), F.lit(ci).alias("ci"), F.lit(mi).alias("mi"),
                                 F.lit(fi).alias("fi")) for child, ci, mi, fi in rows))
    each = df.select("*", F.inline(members))
    cs, ms, fs = (call_state(F.get(F.col("calls"), F.col(i)), F.col("alt_index")) for i in ("ci", "mi", "fi"))
    return each.filter(state_is_het(cs) & state_is_absent(ms) & state_is_absent(fs)).drop("ci", "mi", "fi")


def clinvar_carrier_screen(alleles: DataFrame, samples: Sequence[str], clinvar: DataFrame
                           ) -> DataFrame:
    """Distinct (sample, identity) carriers of alleles the database calls pathogenic.

    ``alleles`` are normalised VCF alleles with ``alt_index`` and raw
    ``calls``; ``clinvar`` holds one row per identity. The database is
    filtered to pathogenic labels first and joined on identity, so calls are
    exploded only on matching lines.
    """
    patho = clinvar.filter(is_pathogenic("clnsig")).select(*IDENTITY, "clnsig")
    hit = alleles.join(broadcast_measured(patho), IDENTITY, "inner")
    ids = F.array(*[F.lit(s) for s in samples])
    long = hit.select(*IDENTITY, "clnsig", "alt_index", F.posexplode("calls").alias("_i", "_c"))
    carriers = long.filter(state_is_carrier(call_state(F.col("_c"), F.col("alt_index"))))
    return carriers.select(F.get(ids, F.col("_i")).alias("sample_id"), *IDENTITY,
                           "clnsig").distinct()


def summarize_bins(db: DataFrame, bin_size: int = 1000) -> DataFrame:
    """Row count and position range per ``(chrom, floor(start / size) * size)`` bin."""
    b = (F.floor(F.col("start") / bin_size) * bin_size).cast("long")
    return (db.groupBy("chrom", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("start").alias("min_start"),
                 F.max("end").alias("max_end")))
