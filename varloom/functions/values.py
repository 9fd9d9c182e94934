"""Lenient value parsing: frequencies, INFO tags, clinical labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clinical-significance substrings that mark a pathogenic label (case-sensitive).
PATHOGENIC_TERMS = ("Pathogenic", "Likely_pathogenic")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_frequency(c: Column | str) -> Column:
    """Frequency text as a double; empty, ``.``, NaN or non-numeric give 0."""
    as_double = _col(c).cast("string").try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0))


def is_pathogenic(clnsig: Column | str) -> Column:
    """CLNSIG contains ``Pathogenic`` or ``Likely_pathogenic``; never null."""
    c = _col(clnsig)
    cond = F.lit(False)
    for term in PATHOGENIC_TERMS:
        cond = cond | c.contains(term)
    return F.coalesce(cond, F.lit(False))


def info_tag(info: Column | str, tag: str) -> Column:
    """Value of the first ``TAG=value`` in a ``;``-separated INFO string, null if absent.

    The INFO text is split once and the entry is found by prefix, which is
    much cheaper than a regular expression over long INFO strings and, unlike
    ``str_to_map``, never raises on repeated keys or flag tags without ``=``.
    """
    prefix = tag + "="
    entry = F.get(F.filter(F.split(_col(info), ";"), lambda x: x.startswith(prefix)), 0)
    return F.substring(entry, len(prefix) + 1, 1 << 30)


def null_if_empty(c: Column | str) -> Column:
    x = _col(c)
    return F.when(x != "", x)
