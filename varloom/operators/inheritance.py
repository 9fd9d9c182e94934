"""Inheritance models over a multi-sample report.

Input rows are report rows: one alternate allele each, an ``alt_index`` and
``calls``, the raw calls in VCF header order. Each role's call is pulled out of
``calls`` once by its header position (no explode, no shuffle), so the
single-variant models are plain filters. Gene-level models (compound het)
aggregate flags per gene with map-side partial aggregation and join the
qualifying genes back, which stays balanced when one gene holds a large share
of the rows.

Genes are compared as whole values; a null or ``.`` gene never pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.genotypes import (call_state, state_is_absent, state_is_carrier,
                                         state_is_het, state_is_hom)
from varloom.functions.values import is_pathogenic
from varloom.operators.filters import best_condition, chrom_condition
from varloom.plans.profiles import COUPLE, HG38, Profile
from varloom.sources.samples import sample_index, sample_indices

MATERNAL, PATERNAL, DE_NOVO = "maternal", "paternal", "de_novo"


def role_call(samples: Sequence[str], sample_id: str, calls: str = "calls") -> Column:
    """The raw call of one sample; an unknown id raises."""
    return F.get(F.col(calls), sample_index(samples, sample_id))


def role_state(samples: Sequence[str], sample_id: str, calls: str = "calls",
               alt_index: str = "alt_index") -> Column:
    return call_state(role_call(samples, sample_id, calls), alt_index)


def with_role_states(df: DataFrame, samples: Sequence[str], roles: dict[str, str],
                     calls: str = "calls", alt_index: str = "alt_index") -> DataFrame:
    """Add ``_<role>`` state structs (dosage, called, ploidy) for the given roles."""
    cols = [role_state(samples, sid, calls, alt_index).alias(f"_{name}")
            for name, sid in roles.items()]
    return df.select("*", *cols)


def _drop_states(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    return df.drop(*[f"_{r}" for r in roles])


def valid_gene(col: str = "gene") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != ".")


def genes_with_origins(tagged: DataFrame, origins: Sequence[str], flag: Column | None = None,
                       gene: str = "gene", origin: str = "origin") -> DataFrame:
    """Genes having at least one row of every listed origin (optionally flagged rows only).

    A two-phase aggregate: partial counts are combined before the shuffle, so a
    gene with a third of all rows costs one small record per partition.
    """
    rows = tagged.filter(valid_gene(gene) & F.col(origin).isNotNull())
    if flag is not None:
        rows = rows.filter(flag)
    aggs = [F.max(F.when(F.col(origin) == o, F.lit(1))).alias(f"has_{i}")
            for i, o in enumerate(origins)]
    found = rows.groupBy(gene).agg(*aggs)
    cond = F.lit(True)
    for i in range(len(origins)):
        cond = cond & F.col(f"has_{i}").isNotNull()
    return found.filter(cond).select(gene)


def genes_with_min_origins(tagged: DataFrame, min_origins: int = 2, gene: str = "gene",
                           origin: str = "origin") -> DataFrame:
    """``(gene, n_origins)`` for genes whose rows carry at least ``min_origins`` origins."""
    return (tagged.filter(valid_gene(gene) & F.col(origin).isNotNull())
            .groupBy(gene).agg(F.count_distinct(origin).cast("int").alias("n_origins"))
            .filter(F.col("n_origins") >= min_origins))


# ---------------------------------------------------------------- trio models

def trio_origin(child: Column, mother: Column, father: Column, with_de_novo: bool) -> Column:
    """Origin of a child-het row from the parents' states."""
    o = (F.when(state_is_het(child) & state_is_het(mother) & state_is_absent(father), F.lit(MATERNAL))
         .when(state_is_het(child) & state_is_het(father) & state_is_absent(mother), F.lit(PATERNAL)))
    if with_de_novo:
        o = o.when(state_is_het(child) & state_is_absent(mother) & state_is_absent(father),
                   F.lit(DE_NOVO))
    return o


def de_novo_condition(c: Column, m: Column, f: Column) -> Column:
    return state_is_het(c) & state_is_absent(m) & state_is_absent(f)


def recessive_condition(c: Column, m: Column, f: Column) -> Column:
    return state_is_hom(c) & ~state_is_hom(m) & ~state_is_hom(f)


def trio_de_novo(df: DataFrame, samples: Sequence[str], child: str, mother: str,
                 father: str) -> DataFrame:
    """Child het; mother and father absent (a no-call parent is absent)."""
    s = with_role_states(df, samples, {"c": child, "m": mother, "f": father})
    return _drop_states(s.filter(de_novo_condition(F.col("_c"), F.col("_m"), F.col("_f"))),
                        "cmf")


def trio_recessive(df: DataFrame, samples: Sequence[str], child: str, mother: str,
                   father: str) -> DataFrame:
    """Child hom; neither parent hom. Parents need not carry; X included."""
    s = with_role_states(df, samples, {"c": child, "m": mother, "f": father})
    return _drop_states(s.filter(recessive_condition(F.col("_c"), F.col("_m"), F.col("_f"))),
                        "cmf")


def trio_dominant(df: DataFrame, samples: Sequence[str], child: str) -> DataFrame:
    """Child het; parents ignored."""
    return df.filter(state_is_het(role_state(samples, child)))


def trio_clinvar(df: DataFrame, samples: Sequence[str], child: str,
                 clnsig: str = "clnsig") -> DataFrame:
    """Child carries the allele and it is labelled pathogenic; no other filter."""
    return df.filter(state_is_carrier(role_state(samples, child)) & is_pathogenic(clnsig))


def tag_trio_origins(df: DataFrame, samples: Sequence[str], child: str, mother: str,
                     father: str, with_de_novo: bool = False) -> DataFrame:
    """Child-het rows with an ``origin`` column (rows without an origin are dropped)."""
    s = with_role_states(df, samples, {"c": child, "m": mother, "f": father})
    tagged = s.withColumn("origin", trio_origin(F.col("_c"), F.col("_m"), F.col("_f"),
                                                with_de_novo))
    return _drop_states(tagged.filter(F.col("origin").isNotNull()), "cmf")


def union_origins(**tables: DataFrame) -> DataFrame:
    """Union all of per-origin tables, each labelled with its keyword as ``origin``."""
    out = None
    for origin, table in tables.items():
        t = table.withColumn("origin", F.lit(origin))
        out = t if out is None else out.unionByName(t)
    if out is None:
        raise ValueError("union_origins needs at least one table")
    return out


def trio_compound_het(df: DataFrame, samples: Sequence[str], child: str, mother: str,
                      father: str, profile: Profile = HG38) -> DataFrame:
    """All maternal and paternal het rows of genes with a best row from each parent.

    Rows of a qualifying gene are returned whether or not they pass the profile.
    """
    tagged = tag_trio_origins(df, samples, child, mother, father).withColumn(
        "_best", best_condition(profile))
    genes = genes_with_origins(tagged, [MATERNAL, PATERNAL], F.col("_best"))
    return tagged.join(genes, "gene", "left_semi").drop("_best")


def multi_origin_genes(df: DataFrame, samples: Sequence[str], child: str, mother: str,
                       father: str, min_origins: int = 2) -> DataFrame:
    """Genes whose child-het rows come from at least ``min_origins`` origins."""
    tagged = tag_trio_origins(df, samples, child, mother, father, with_de_novo=True)
    return genes_with_min_origins(tagged, min_origins)


def keep_multi_hit_genes(df: DataFrame, min_rows: int = 2, gene: str = "gene") -> DataFrame:
    """Every row of a gene with at least ``min_rows`` rows; null and ``.`` never qualify."""
    genes = (df.filter(valid_gene(gene)).groupBy(gene).count()
             .filter(F.col("count") >= min_rows).select(gene))
    return df.join(genes, gene, "left_semi")


# -------------------------------------------------------------- family models

def _affected_states(samples: Sequence[str], affected: Sequence[str]) -> list[Column]:
    sample_indices(samples, affected)
    return [role_state(samples, a) for a in affected]


def affected_calls(samples: Sequence[str], affected: Sequence[str]) -> Column:
    """Array of the affected samples' raw calls, in the given order."""
    return F.array(*[role_call(samples, a) for a in affected])


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def family_shared_hom(df: DataFrame, samples: Sequence[str], affected: Sequence[str]) -> DataFrame:
    """Every affected sample hom; ``calls`` keeps only their calls."""
    states = _affected_states(samples, affected)
    return (df.filter(_all([state_is_hom(s) for s in states]))
            .withColumn("calls", affected_calls(samples, affected)))


def family_shared_het(df: DataFrame, samples: Sequence[str], affected: Sequence[str]) -> DataFrame:
    """Every affected sample het; ``calls`` keeps only their calls."""
    states = _affected_states(samples, affected)
    return (df.filter(_all([state_is_het(s) for s in states]))
            .withColumn("calls", affected_calls(samples, affected)))


def family_clinvar(df: DataFrame, samples: Sequence[str], affected: Sequence[str],
                   clnsig: str = "clnsig") -> DataFrame:
    """Some affected sample carries the allele and it is labelled pathogenic."""
    states = _affected_states(samples, affected)
    return df.filter(_any([state_is_carrier(s) for s in states]) & is_pathogenic(clnsig))


# -------------------------------------------------------------- couple models

def couple_origin(m: Column, f: Column) -> Column:
    return (F.when(state_is_het(m) & state_is_absent(f), F.lit(MATERNAL))
            .when(state_is_het(f) & state_is_absent(m), F.lit(PATERNAL)))


def couple_shared_het(df: DataFrame, samples: Sequence[str], mother: str, father: str) -> DataFrame:
    """Both partners het."""
    return df.filter(state_is_het(role_state(samples, mother))
                     & state_is_het(role_state(samples, father)))


def couple_compound_het(df: DataFrame, samples: Sequence[str], mother: str, father: str,
                        profile: Profile = COUPLE) -> DataFrame:
    """Best rows with an origin, in genes with a best row from each partner."""
    s = with_role_states(df, samples, {"m": mother, "f": father})
    tagged = _drop_states(
        s.withColumn("origin", couple_origin(F.col("_m"), F.col("_f")))
        .filter(F.col("origin").isNotNull() & best_condition(profile)), "mf")
    genes = genes_with_origins(tagged, [MATERNAL, PATERNAL])
    return tagged.join(genes, "gene", "left_semi")


def couple_x_linked(df: DataFrame, samples: Sequence[str], mother: str, father: str,
                    profile: Profile = COUPLE, chrom: str = "X") -> DataFrame:
    """Best rows on X where the mother is het and the father absent."""
    return df.filter(chrom_condition(chrom) & best_condition(profile)
                     & state_is_het(role_state(samples, mother))
                     & state_is_absent(role_state(samples, father)))


def couple_clinvar(df: DataFrame, samples: Sequence[str], mother: str, father: str,
                   clnsig: str = "clnsig") -> DataFrame:
    """Either partner carries the allele and it is labelled pathogenic."""
    return df.filter((state_is_carrier(role_state(samples, mother))
                      | state_is_carrier(role_state(samples, father))) & is_pathogenic(clnsig))
