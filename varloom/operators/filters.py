"""Row filters over report and VCF tables.

Every predicate is null-safe: it returns true or false, never null, so a
missing value follows the rule stated for it instead of silently dropping the
row. Functional classes are compared as whole values (``exonic;splicing`` is
neither ``exonic`` nor ``splicing``) except in :func:`drop_by_words`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import canonical_chrom, is_symbolic_alt_text
from varloom.functions.values import is_pathogenic, lenient_frequency
from varloom.plans.profiles import (ALLOW, DENY, DENY_WORDS, FUNCTIONAL_ALLOW,
                                    FUNCTIONAL_DENY, HG38, SPLICE_CLASSES, Profile)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def pass_condition(allow_missing: bool = True, col: str = "filter",
                   values: Iterable[str] | None = None) -> Column:
    vals = list(values) if values is not None else (["PASS", "."] if allow_missing else ["PASS"])
    return _true(F.col(col).isin(vals))


def filter_pass(df: DataFrame, allow_missing: bool = True, col: str = "filter") -> DataFrame:
    """FILTER is ``PASS``, or also ``.`` when ``allow_missing``."""
    return df.filter(pass_condition(allow_missing, col))


def rare_condition(limits: Mapping[str, float]) -> Column:
    cond = F.lit(True)
    for column, limit in limits.items():
        cond = cond & (lenient_frequency(column) < F.lit(float(limit)))
    return cond


def filter_rare(df: DataFrame, limits: Mapping[str, float] | None = None) -> DataFrame:
    """Every listed frequency strictly below its limit; missing or junk counts as 0."""
    return df.filter(rare_condition(limits if limits is not None else HG38.limits))


def functional_condition(terms: Iterable[str] = FUNCTIONAL_ALLOW, col: str = "func") -> Column:
    return _true(F.col(col).isin(list(terms)))


def keep_functional(df: DataFrame, terms: Iterable[str] = FUNCTIONAL_ALLOW,
                    col: str = "func") -> DataFrame:
    """Functional class equals an allow-list term as a whole value."""
    return df.filter(functional_condition(terms, col))


def noncoding_condition(terms: Iterable[str] = FUNCTIONAL_DENY, col: str = "func") -> Column:
    """True where the class is not a deny-list term; a missing class is kept."""
    return ~_true(F.col(col).isin(list(terms)))


def drop_noncoding(df: DataFrame, terms: Iterable[str] = FUNCTIONAL_DENY,
                   col: str = "func") -> DataFrame:
    """Drop rows whose class equals a deny-list term; null and combined classes stay."""
    return df.filter(noncoding_condition(terms, col))


def words_pattern(terms: Iterable[str]) -> str:
    """Regex matching any term as a whole word (words are ``[A-Za-z0-9_]`` runs)."""
    alternatives = "|".join(sorted({t for t in terms}, key=len, reverse=True))
    return r"(?<![A-Za-z0-9_])(?:" + alternatives + r")(?![A-Za-z0-9_])"


def words_condition(terms: Iterable[str] = FUNCTIONAL_DENY,
                    cols: Iterable[str] = ("func",)) -> Column:
    """True where none of ``cols`` contains a deny term as a whole word."""
    cols = list(cols)
    text = F.col(cols[0]) if len(cols) == 1 else F.concat_ws("\t", *[F.col(c) for c in cols])
    return ~_true(text.rlike(words_pattern(terms)))


def drop_by_words(df: DataFrame, terms: Iterable[str] = FUNCTIONAL_DENY,
                  cols: Iterable[str] = ("func",)) -> DataFrame:
    """Drop rows containing a deny term as a whole word; pass all columns for a line-wide match."""
    return df.filter(words_condition(terms, cols))


def splice_candidates(df: DataFrame, col: str = "func") -> DataFrame:
    """Functional class is exactly ``splicing`` or ``intronic``."""
    return df.filter(functional_condition(SPLICE_CLASSES, col))


def filter_pathogenic(df: DataFrame, col: str = "clnsig") -> DataFrame:
    """CLNSIG contains ``Pathogenic`` or ``Likely_pathogenic`` (case-sensitive)."""
    return df.filter(is_pathogenic(col))


def chrom_condition(chrom: str = "X", col: str = "chrom") -> Column:
    target = chrom[3:] if chrom.startswith("chr") else chrom
    target = "MT" if target == "M" else target
    return _true(canonical_chrom(col) == F.lit(target))


def filter_chrom(df: DataFrame, chrom: str = "X", col: str = "chrom") -> DataFrame:
    """Rows on one chromosome; ``chrX`` and ``X`` both match ``X``."""
    return df.filter(chrom_condition(chrom, col))


def drop_symbolic_alleles(df: DataFrame, col: str = "alt") -> DataFrame:
    """Drop lines whose ALT text contains ``<``, ``[`` or ``]``."""
    return df.filter(~_true(is_symbolic_alt_text(col)))


def best_condition(profile: Profile = HG38) -> Column:
    """The profile's quality, rarity and function tests as one null-safe predicate."""
    cond = rare_condition(profile.limits)
    if profile.check_filter:
        cond = cond & pass_condition(col=profile.filter_col, values=profile.pass_values)
    if profile.function_rule == ALLOW:
        cond = cond & functional_condition(profile.allow_terms, profile.func_col)
    elif profile.function_rule == DENY:
        cond = cond & noncoding_condition(profile.deny_terms, profile.func_col)
    elif profile.function_rule == DENY_WORDS:
        cond = cond & words_condition(profile.deny_terms, (profile.func_col,))
    else:
        raise ValueError(f"unknown function rule {profile.function_rule!r}")
    return cond


def best_candidates(df: DataFrame, profile: Profile = HG38) -> DataFrame:
    """Quality, rarity and functional filters of a profile in one ``filter``."""
    return df.filter(best_condition(profile))


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str = "variant_key") -> DataFrame:
    """Semi-join on the variant key; the key table may repeat keys."""
    return df.join(keys.select(key), key, "left_semi")


def filter_by_genes(df: DataFrame, genes: DataFrame, gene: str = "gene") -> DataFrame:
    """Semi-join on the whole gene value (``G;G-AS1`` does not match ``G``)."""
    return df.join(genes.select(gene).filter(F.col(gene).isNotNull()), gene, "left_semi")
