"""Genotype expressions over raw VCF call text.

A raw call looks like ``0/1:12,9:21:60``. Its genotype is the text before the
first ``:``; alleles are separated by ``/`` (unphased) or ``|`` (phased) and
``.`` is an uncalled allele. All classes are defined against one alternate
allele, the row's ``alt_index``:

=========  =====================================================
dosage     number of called alleles equal to ``alt_index``
het        exactly two called alleles and dosage 1
hom        every allele called and equal to ``alt_index`` (haploid ``1`` too)
absent     dosage 0; a no-call is absent
carrier    dosage above 0
=========  =====================================================

Only the genotype sub-field is read, so a trailing phased sub-field such as
``PGT=0|0`` never changes a class. The expressions use ``split`` and
``array_remove`` rather than lambdas so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT, HET, HOM, CARRIER = "absent", "het", "hom", "carrier"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genotype_text(call: Column | str) -> Column:
    """Text of the call before the first ``:``."""
    return F.substring_index(_col(call), ":", 1)


def genotype_alleles(call: Column | str) -> Column:
    """Allele tokens of the genotype as strings (``.`` kept as ``.``)."""
    return F.split(genotype_text(call), r"[/|]")


def row_genotype_alleles(calls: Column | str) -> Column:
    """Allele tokens of every call of a row, in call order, as one array.

    Equal to flattening :func:`genotype_alleles` over the calls, but the calls
    are joined with tabs (which a VCF sample field cannot hold) and split
    once, so a row costs two regular-expression passes instead of one per
    sample, with no lambda outside generated code. Null calls hold no
    alleles; a row without calls gives an empty array.
    """
    calls = _col(calls)
    genotypes = F.regexp_replace(F.array_join(calls, "\t"), ":[^\t]*", "")
    return F.when(F.size(F.array_compact(calls)) > 0, F.split(genotypes, "[/|\t]")).otherwise(
        F.array().cast("array<string>"))


def allele_numbers(call: Column | str) -> Column:
    """Allele numbers of the genotype as ints, ``.`` (or junk) as null."""
    return F.transform(genotype_alleles(call), lambda a: a.try_cast("int"))


def is_phased(call: Column | str) -> Column:
    return genotype_text(call).contains("|")


def ploidy(call: Column | str) -> Column:
    return F.size(genotype_alleles(call))


def called_count(call: Column | str) -> Column:
    return F.size(F.array_remove(genotype_alleles(call), "."))


def dosage(call: Column | str, alt_index: Column | str | int) -> Column:
    """Copies of allele ``alt_index`` in the call; 0 for a missing call."""
    alleles = genotype_alleles(call)
    target = (F.lit(str(alt_index)) if isinstance(alt_index, int)
              else _col(alt_index).cast("string"))
    n = F.size(alleles) - F.size(F.array_remove(alleles, target))
    return F.coalesce(n, F.lit(0))


def call_state(call: Column | str, alt_index: Column | str | int) -> Column:
    """Struct ``(dosage, called, ploidy)`` computed once per call."""
    alleles = genotype_alleles(call)
    target = (F.lit(str(alt_index)) if isinstance(alt_index, int)
              else _col(alt_index).cast("string"))
    n_all = F.size(alleles)
    return F.struct(
        F.coalesce(n_all - F.size(F.array_remove(alleles, target)), F.lit(0)).alias("dosage"),
        F.coalesce(F.size(F.array_remove(alleles, ".")), F.lit(0)).alias("called"),
        F.coalesce(n_all, F.lit(0)).alias("ploidy"),
    )


def state_is_het(state: Column) -> Column:
    return (state["called"] == 2) & (state["dosage"] == 1)


def state_is_hom(state: Column) -> Column:
    return ((state["ploidy"] > 0) & (state["called"] == state["ploidy"])
            & (state["dosage"] == state["ploidy"]))


def state_is_absent(state: Column) -> Column:
    return state["dosage"] == 0


def state_is_carrier(state: Column) -> Column:
    return state["dosage"] > 0


def state_class(state: Column) -> Column:
    """``absent``, ``het``, ``hom`` or ``carrier`` (any other non-zero dosage)."""
    return (F.when(state_is_absent(state), F.lit(ABSENT))
            .when(state_is_het(state), F.lit(HET))
            .when(state_is_hom(state), F.lit(HOM))
            .otherwise(F.lit(CARRIER)))


def is_het(call, alt_index) -> Column:
    return state_is_het(call_state(call, alt_index))


def is_hom(call, alt_index) -> Column:
    return state_is_hom(call_state(call, alt_index))


def is_absent(call, alt_index) -> Column:
    return dosage(call, alt_index) == 0


def is_carrier(call, alt_index) -> Column:
    return dosage(call, alt_index) > 0


def has_nonref_allele(call: Column | str) -> Column:
    """The genotype holds an allele number above 0 (any alternate allele)."""
    return F.exists(allele_numbers(call), lambda a: F.coalesce(a > 0, F.lit(False)))
