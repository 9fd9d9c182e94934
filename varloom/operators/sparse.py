"""Sparse (carrier-only) inheritance models and twin comparisons.

Sparse models start from a proband's carrier rows with each parent's call
attached, ``.`` where the parent does not carry the row. A parent without a
matching row is therefore absent. On a wide multi-sample report the calls are
read by header position (a projection); per-sample carrier tables are joined
on identity instead (:func:`attach_relatives_long`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import variant_key
from varloom.functions.genotypes import (call_state, state_is_absent, state_is_carrier,
                                         state_is_het, state_is_hom)
from varloom.operators.filters import chrom_condition
from varloom.operators.inheritance import DE_NOVO, MATERNAL, PATERNAL, valid_gene
from varloom.session import reliable_checkpoint
from varloom.sources.samples import sample_index

DE_NOVO_MODEL, X_LINKED_MODEL, RECESSIVE_MODEL, COMPOUND_HET_MODEL = (
    "de_novo", "x_linked", "recessive", "compound_het")
SPARSE_MODELS = (DE_NOVO_MODEL, X_LINKED_MODEL, RECESSIVE_MODEL, COMPOUND_HET_MODEL)
MISSING_CALL = "."


def attach_relatives(df: DataFrame, samples: Sequence[str], child: str, mother: str,
                     father: str) -> DataFrame:
    """The child's carrier rows with ``child_call``, ``mother_call`` and ``father_call``.

    A parent's call is kept only where that parent carries the same row.
    """
    def call(s):
        return F.get(F.col("calls"), sample_index(samples, s))

    def if_carrier(s):
        return F.when(state_is_carrier(call_state(call(s), F.col("alt_index"))),
                      call(s)).otherwise(F.lit(MISSING_CALL))

    return (df.filter(state_is_carrier(call_state(call(child), F.col("alt_index"))))
            .select("*", call(child).alias("child_call"), if_carrier(mother).alias("mother_call"),
                    if_carrier(father).alias("father_call")))


def attach_relatives_long(child_rows: DataFrame, mother_rows: DataFrame, father_rows: DataFrame,
                          on: Sequence[str], call: str = "call") -> DataFrame:
    """Left-join per-sample carrier tables on identity; unmatched parents get ``.``."""
    m = mother_rows.select(*on, F.col(call).alias("mother_call"))
    f = father_rows.select(*on, F.col(call).alias("father_call"))
    return (child_rows.withColumnRenamed(call, "child_call")
            .join(m, list(on), "left").join(f, list(on), "left")
            .fillna(MISSING_CALL, ["mother_call", "father_call"]))


def _states(alt_index: str = "alt_index") -> tuple[Column, Column, Column]:
    return tuple(call_state(F.col(c), F.col(alt_index))
                 for c in ("child_call", "mother_call", "father_call"))


def sparse_labels(chrom: str = "X") -> Column:
    """Array of single-row sparse models a carrier row satisfies."""
    c, m, f = _states()
    de_novo = state_is_het(c) & state_is_absent(m) & state_is_absent(f)
    x_linked = (chrom_condition(chrom) & state_is_hom(c) & ~state_is_hom(m)
                & state_is_absent(f))
    recessive = state_is_hom(c) & ~state_is_hom(m) & ~state_is_hom(f)
    return F.filter(F.array(F.when(de_novo, F.lit(DE_NOVO_MODEL)),
                            F.when(x_linked, F.lit(X_LINKED_MODEL)),
                            F.when(recessive, F.lit(RECESSIVE_MODEL))),
                    lambda x: x.isNotNull())


def sparse_origin() -> Column:
    """Origin of a proband-het row: de novo, maternal or paternal (by which parent carries)."""
    c, m, f = _states()
    return (F.when(state_is_het(c) & state_is_absent(m) & state_is_absent(f), F.lit(DE_NOVO))
            .when(state_is_het(c) & state_is_carrier(m) & state_is_absent(f), F.lit(MATERNAL))
            .when(state_is_het(c) & state_is_carrier(f) & state_is_absent(m), F.lit(PATERNAL)))


def sparse_de_novo(joined: DataFrame) -> DataFrame:
    """Proband het; neither parent carries the row."""
    return joined.filter(F.array_contains(sparse_labels(), DE_NOVO_MODEL))


def sparse_x_linked(joined: DataFrame, chrom: str = "X") -> DataFrame:
    """On X: proband hom, mother not hom, father absent."""
    return joined.filter(F.array_contains(sparse_labels(chrom), X_LINKED_MODEL))


def sparse_recessive(joined: DataFrame) -> DataFrame:
    """Proband hom; neither parent hom (X rows included)."""
    return joined.filter(F.array_contains(sparse_labels(), RECESSIVE_MODEL))


def sparse_compound_het(joined: DataFrame, group: Sequence[str] = (), min_origins: int = 2
                        ) -> DataFrame:
    """Proband-het rows with an origin, in genes hit from at least two origins.

    ``group`` adds grouping columns (such as the proband id) when several
    probands' rows are processed together.
    """
    tagged = joined.withColumn("origin", sparse_origin()).filter(F.col("origin").isNotNull())
    keys = [*group, "gene"]
    genes = (tagged.filter(valid_gene()).groupBy(*keys)
             .agg(F.count_distinct("origin").alias("_n"))
             .filter(F.col("_n") >= min_origins).select(*keys))
    return tagged.join(genes, keys, "left_semi")


def sparse_results(joined: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """All four sparse models as one long table with a ``model`` column."""
    single = (joined.withColumn("model", F.explode(sparse_labels()))
              .withColumn("origin", F.lit(None).cast("string")))
    comp = sparse_compound_het(joined, group).withColumn("model", F.lit(COMPOUND_HET_MODEL))
    return single.unionByName(comp.select(*single.columns))


def twin_results(df: DataFrame, samples: Sequence[str], twins: Sequence[str], mother: str,
                 father: str) -> DataFrame:
    """Sparse model results of each twin: ``sample_id, model, row_no, variant_key, ...``.

    Both twins are handled in one pass over the report: each row is expanded
    to one row per twin who carries it (a generator in the scan stage), and
    the gene grouping of the compound-het model is keyed by twin.
    """
    def call(s):
        return F.get(F.col("calls"), sample_index(samples, s))

    def if_carrier(s):
        return F.when(state_is_carrier(call_state(call(s), F.col("alt_index"))),
                      call(s)).otherwise(F.lit(MISSING_CALL))

    per_twin = F.array(*[F.struct(F.lit(t).alias("sample_id"), call(t).alias("child_call"))
                         for t in twins])
    expanded = df.select("*", F.explode(per_twin).alias("_t"))
    joined = (expanded.select(*df.columns, "_t.sample_id", "_t.child_call")
              .filter(state_is_carrier(call_state(F.col("child_call"), F.col("alt_index"))))
              .withColumn("mother_call", if_carrier(mother))
              .withColumn("father_call", if_carrier(father))
              .withColumn("variant_key", variant_key("chrom", "start", "ref", "obs")))
    return sparse_results(joined, ("sample_id",))


def twin_key_presence(results: DataFrame, a: str, b: str) -> DataFrame:
    """Per ``(model, variant_key)``: whether twin ``a``'s and twin ``b``'s results hold it.

    One aggregate with partial combining, so a key repeated in many rows costs
    one small record per partition.
    """
    return results.groupBy("model", "variant_key").agg(
        F.bool_or(F.col("sample_id") == a).alias("_in_a"),
        F.bool_or(F.col("sample_id") == b).alias("_in_b"))


def twin_sharing(results: DataFrame, a: str, b: str) -> DataFrame:
    """Result rows labelled ``sharing``: discordant rows of either twin, concordant rows of ``a``.

    A row is discordant when the other twin's result for the same model lacks
    its key, and concordant (reported for ``a`` only) when it holds it. The
    results (model rows only, far fewer than the report) are stored once and
    read twice, for the key presence and for the rows, so the report is not
    scanned and parsed again for each.
    """
    results = reliable_checkpoint(results)
    x = results.join(twin_key_presence(results, a, b), ["model", "variant_key"], "inner")
    is_a, is_b = F.col("sample_id") == a, F.col("sample_id") == b
    sharing = (F.when((is_a & ~F.col("_in_b")) | (is_b & ~F.col("_in_a")), F.lit("discordant"))
               .when(is_a & F.col("_in_b"), F.lit("concordant")))
    return (x.select(*results.columns, sharing.alias("sharing"))
            .filter(F.col("sharing").isNotNull()))


def twin_discordant(results: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of each twin's result whose key is missing from the other's result for that model."""
    out = twin_sharing(results, a, b)
    return out.filter(F.col("sharing") == "discordant").drop("sharing")


def twin_concordant(results: DataFrame, samples: Sequence[str], proband: str,
                    sibling: str) -> DataFrame:
    """Proband rows whose key is in the sibling's result for the same model, with the sibling's call."""
    out = twin_sharing(results, proband, sibling)
    both = out.filter(F.col("sharing") == "concordant").drop("sharing")
    return both.withColumn("sibling_call", F.get(F.col("calls"), sample_index(samples, sibling)))
