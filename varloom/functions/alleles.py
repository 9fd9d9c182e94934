"""Chromosome, allele and variant-key expressions.

Allele normalisation puts a VCF ``(pos, REF, ALT)`` into the annotator's
start/end form with ``-`` for an empty allele. The first matching rule wins;
there is no suffix trimming and no left shift:

=================================  ==============  ==============  ======  ======
case                               start           end             ref     alt
=================================  ==============  ==============  ======  ======
ALT a proper prefix of REF         pos+len(ALT)    pos+len(REF)-1  rest    ``-``
REF a proper prefix of ALT         pos+len(REF)-1  same as start   ``-``   rest
otherwise (one-base pairs too)     pos             pos+len(REF)-1  REF     ALT
=================================  ==============  ==============  ======  ======
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bases accepted in a single-base change; any other base becomes "0".
VALID_BASES = "ACGT"
INVALID_BASE_MARK = "0"
EMPTY_ALLELE = "-"
# Characters that mark symbolic and breakend alternate alleles.
SYMBOLIC_ALT_PATTERN = r"[<\[\]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_chrom(chrom: Column | str) -> Column:
    """Chromosome without a leading ``chr``; ``chrM`` (and ``M``) become ``MT``."""
    stripped = F.regexp_replace(_col(chrom), r"^chr", "")
    return F.when(stripped == "M", F.lit("MT")).otherwise(stripped)


def is_skippable_alt(alt: Column | str) -> Column:
    """ALT values that name no concrete allele: ``.``, ``*`` and symbolic ones."""
    a = _col(alt)
    return (a == ".") | (a == "*") | a.rlike(SYMBOLIC_ALT_PATTERN)


def is_symbolic_alt_text(alt_text: Column | str) -> Column:
    """ALT text (possibly a comma list) contains ``<``, ``[`` or ``]``."""
    return _col(alt_text).rlike(SYMBOLIC_ALT_PATTERN)


def mark_invalid_single_bases(ref: Column, alt: Column) -> tuple[Column, Column]:
    """In a one-base change, replace a base other than A, C, G, T with ``0``."""
    single = (F.length(ref) == 1) & (F.length(alt) == 1)

    def fix(x: Column) -> Column:
        return F.when(single & ~x.rlike(f"^[{VALID_BASES}]$"), F.lit(INVALID_BASE_MARK)).otherwise(x)

    return fix(ref), fix(alt)


def normalized_allele(pos: Column | str, ref: Column | str, alt: Column | str,
                      upper: bool = True) -> Column:
    """Struct ``(start, end, ref, alt)`` in start/end form."""
    p = _col(pos).cast("long")
    r = F.upper(_col(ref)) if upper else _col(ref)
    a = F.upper(_col(alt)) if upper else _col(alt)
    lr, la = F.length(r), F.length(a)
    alt_prefix_of_ref = (la < lr) & r.startswith(a)
    ref_prefix_of_alt = (lr < la) & a.startswith(r)
    start = (F.when(alt_prefix_of_ref, p + la)
             .when(ref_prefix_of_alt, p + lr - 1)
             .otherwise(p))
    end = (F.when(alt_prefix_of_ref, p + lr - 1)
           .when(ref_prefix_of_alt, p + lr - 1)
           .otherwise(p + lr - 1))
    new_ref = (F.when(alt_prefix_of_ref, F.substring(r, la + 1, 1 << 30))
               .when(ref_prefix_of_alt, F.lit(EMPTY_ALLELE))
               .otherwise(r))
    new_alt = (F.when(alt_prefix_of_ref, F.lit(EMPTY_ALLELE))
               .when(ref_prefix_of_alt, F.substring(a, lr + 1, 1 << 30))
               .otherwise(a))
    return F.struct(start.alias("start"), end.alias("end"),
                    new_ref.alias("ref"), new_alt.alias("alt"))


def variant_key(chrom: Column | str, start: Column | str, ref: Column | str,
                obs: Column | str) -> Column:
    """Display key ``chrom-start-ref-obs``; not meant to be split back."""
    return F.concat_ws("-", canonical_chrom(chrom), _col(start).cast("string"),
                       _col(ref), _col(obs))


IDENTITY = ["chrom", "start", "end", "ref", "alt"]
REPORT_IDENTITY = ["chrom", "start", "end", "ref", "obs"]
