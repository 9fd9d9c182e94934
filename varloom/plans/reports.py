"""End-to-end candidate reports: one labelled table per family type.

Each report returns the matching report rows with ``model`` and ``tier``
(``all``, ``splice``, ``best``) columns, ready to be written with
``partitionBy('model', 'tier')``. Every row is tested against all models in
one projection that builds an array of ``(model, tier)`` labels, which is then
exploded; the only shuffles are the per-gene aggregates of the compound-het
models and the key comparisons of the twin report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.genotypes import (state_is_absent, state_is_carrier, state_is_het,
                                         state_is_hom)
from varloom.functions.values import is_pathogenic
from varloom.operators import cohort, sparse
from varloom.operators.filters import (best_condition, chrom_condition, functional_condition,
                                       pass_condition, rare_condition)
from varloom.operators.inheritance import (MATERNAL, PATERNAL, _affected_states, affected_calls,
                                           couple_origin, genes_with_origins, trio_origin,
                                           with_role_states)
from varloom.plans.sizing import broadcast_measured
from varloom.plans.profiles import (CASE_CONTROL_HG38, COUPLE, HG38, SPLICE_CLASSES, TWIN,
                                    Profile)
from varloom.session import reliable_checkpoint

ALL, SPLICE, BEST = "all", "splice", "best"


def _label(model: str, tier: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(model).alias("model"), F.lit(tier).alias("tier")))


def _explode_labels(df: DataFrame, labels: Sequence[Column]) -> DataFrame:
    arr = F.filter(F.array(*labels), lambda x: x.isNotNull())
    return (df.select("*", F.explode(arr).alias("_l"))
            .select("_l.model", "_l.tier", *df.columns))


def _gene_flag(tagged: DataFrame, origins: Sequence[str], flag: Column | None, name: str) -> DataFrame:
    # Broadcast if small, so the report's rows are not shuffled by gene.
    genes = broadcast_measured(genes_with_origins(tagged, origins, flag).withColumn(name, F.lit(True)))
    return (tagged.join(genes, "gene", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def trio_report(df: DataFrame, samples: Sequence[str], child: str, mother: str, father: str,
                profile: Profile = HG38) -> DataFrame:
    """De novo, recessive and compound het in all/splice/best, dominant in splice/best,
    and clinical carriers, as one table labelled by model and tier.

    Splice tiers of the trio report take no quality or rarity filter.
    """
    s = with_role_states(df, samples, {"c": child, "m": mother, "f": father})
    c, m, f = F.col("_c"), F.col("_m"), F.col("_f")
    s = s.withColumn("origin", trio_origin(c, m, f, with_de_novo=False)).withColumn(
        "_best", best_condition(profile))
    s = _gene_flag(s, [MATERNAL, PATERNAL], F.col("_best"), "_gene_ok")
    best, splice = F.col("_best"), functional_condition(SPLICE_CLASSES)
    de_novo = state_is_het(c) & state_is_absent(m) & state_is_absent(f)
    recessive = state_is_hom(c) & ~state_is_hom(m) & ~state_is_hom(f)
    comp = F.col("origin").isNotNull() & F.col("_gene_ok")
    dominant = state_is_het(c)
    labels = []
    for model, cond in (("de_novo", de_novo), ("recessive", recessive), ("compound_het", comp)):
        labels += [_label(model, ALL, cond), _label(model, SPLICE, cond & splice),
                   _label(model, BEST, cond & best)]
    labels += [_label("dominant", SPLICE, dominant & splice), _label("dominant", BEST, dominant & best),
               _label("clinvar", ALL, state_is_carrier(c) & is_pathogenic("clnsig"))]
    out = _explode_labels(s, labels)
    return out.drop("_c", "_m", "_f", "_best", "_gene_ok").withColumn(
        "origin", F.when(F.col("model") == "compound_het", F.col("origin")))


def family_report(df: DataFrame, samples: Sequence[str], affected: Sequence[str],
                  profile: Profile = HG38) -> DataFrame:
    """Shared hom and shared het in all/splice/best plus clinical carriers.

    Splice tiers here keep the quality and rarity filters; ``calls`` keeps
    only the affected samples' calls.
    """
    states = _affected_states(samples, affected)
    all_hom, all_het, any_carrier = F.lit(True), F.lit(True), F.lit(False)
    for st in states:
        all_hom = all_hom & state_is_hom(st)
        all_het = all_het & state_is_het(st)
        any_carrier = any_carrier | state_is_carrier(st)
    best = best_condition(profile)
    splice = (functional_condition(SPLICE_CLASSES) & pass_condition(values=profile.pass_values)
              & rare_condition(profile.limits))
    labels = []
    for model, cond in (("shared_hom", all_hom), ("shared_het", all_het)):
        labels += [_label(model, ALL, cond), _label(model, SPLICE, cond & splice),
                   _label(model, BEST, cond & best)]
    labels.append(_label("clinvar", ALL, any_carrier & is_pathogenic("clnsig")))
    out = _explode_labels(df, labels)
    return out.withColumn("calls", affected_calls(samples, affected))


def couple_report(df: DataFrame, samples: Sequence[str], mother: str, father: str,
                  profile: Profile = COUPLE, chrom: str = "X") -> DataFrame:
    """Shared het (all, best), compound het, X-linked and clinical carriers of a couple."""
    s = with_role_states(df, samples, {"m": mother, "f": father})
    m, f = F.col("_m"), F.col("_f")
    s = s.withColumn("_best", best_condition(profile)).withColumn("origin", couple_origin(m, f))
    s = _gene_flag(s, [MATERNAL, PATERNAL], F.col("_best"), "_gene_ok")
    best = F.col("_best")
    shared = state_is_het(m) & state_is_het(f)
    labels = [
        _label("shared_het", ALL, shared), _label("shared_het", BEST, shared & best),
        _label("compound_het", BEST, best & F.col("origin").isNotNull() & F.col("_gene_ok")),
        _label("x_linked", BEST, best & chrom_condition(chrom) & state_is_het(m) & state_is_absent(f)),
        _label("clinvar", ALL, (state_is_carrier(m) | state_is_carrier(f)) & is_pathogenic("clnsig")),
    ]
    out = _explode_labels(s, labels)
    return out.drop("_m", "_f", "_best", "_gene_ok").withColumn(
        "origin", F.when(F.col("model") == "compound_het", F.col("origin")))


def twin_report(df: DataFrame, samples: Sequence[str], twins: Sequence[str], mother: str,
                father: str, profile: Profile = TWIN) -> DataFrame:
    """Four sparse models per twin, then discordant and concordant rows in all and best tiers.

    The profile filters are applied after matching, so a variant can be
    discordant in ``all`` and absent from ``best``.
    """
    a, b = twins
    results = sparse.twin_results(df, samples, twins, mother, father)
    both = sparse.twin_sharing(results, a, b)
    tiers = F.filter(F.array(F.lit(ALL), F.when(best_condition(profile), F.lit(BEST))),
                     lambda x: x.isNotNull())
    return both.withColumn("tier", F.explode(tiers))


def sparse_trio_report(df: DataFrame, samples: Sequence[str], proband: str, mother: str,
                       father: str, profile: Profile = HG38) -> DataFrame:
    """Filter the proband's carrier rows first, attach parents' calls, then the four models."""
    joined = sparse.attach_relatives(df, samples, proband, mother, father)
    return sparse.sparse_results(joined.filter(best_condition(profile)))


def case_control_report(annotated: DataFrame, samples: Sequence[str], cases: Sequence[str],
                        profile: Profile = CASE_CONTROL_HG38, key: str = "row_no") -> DataFrame:
    """Per case, the annotated rows whose key every case carries, in all and best tiers.

    ``annotated`` is the annotation of the contrasted sites (annotated once,
    not once per sample).
    """
    # Stored once: the intersection and the join back both read it, and
    # neither recomputes the annotation.
    stored = reliable_checkpoint(annotated)
    shared = cohort.intersect_affected(stored, samples, cases, key=key)
    rows = stored.join(shared.drop("variant_key"), key, "inner")
    tiers = F.filter(F.array(F.lit(ALL), F.when(best_condition(profile), F.lit(BEST))),
                     lambda x: x.isNotNull())
    return rows.withColumn("tier", F.explode(tiers))
