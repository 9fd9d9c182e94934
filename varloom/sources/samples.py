"""Sample ids from the VCF header and roles from the pedigree table.

Only metadata reaches the Spark driver here: the single ``#CHROM`` header line
and pedigree rows, both bounded by the number of sequenced samples. Variant
rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIXED_VCF_FIELDS = ["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT"]


class SampleError(ValueError):
    """An unknown sample id, an empty sample list or a malformed header."""


def chrom_line(header: DataFrame, text_col: str = "text") -> str:
    """The tab-separated ``#CHROM`` line of a header table (one row)."""
    rows = (header.filter(F.col(text_col).startswith("#CHROM"))
            .select(text_col).limit(2).collect())
    if len(rows) != 1:
        raise SampleError(f"expected one #CHROM header line, found {len(rows)}")
    return rows[0][0]


def samples_from_chrom_line(line: str) -> list[str]:
    fields = line.rstrip("\r\n").split("\t")
    if fields[: len(FIXED_VCF_FIELDS)] != FIXED_VCF_FIELDS:
        raise SampleError("the #CHROM line does not start with the nine fixed VCF fields")
    return fields[len(FIXED_VCF_FIELDS):]


def header_samples(header: DataFrame, text_col: str = "text") -> list[str]:
    """Sample ids in column order, from a header table with a ``text`` column."""
    return samples_from_chrom_line(chrom_line(header, text_col))


def sample_index(samples: Sequence[str], sample_id: str) -> int:
    """0-based position of ``sample_id``; an unknown id raises."""
    try:
        return list(samples).index(sample_id)
    except ValueError:
        raise SampleError(f"sample {sample_id!r} is not in the VCF header") from None


def sample_indices(samples: Sequence[str], sample_ids: Sequence[str]) -> list[int]:
    if not sample_ids:
        raise SampleError("the sample list is empty")
    return [sample_index(samples, s) for s in sample_ids]


def pedigree_ids(pedigree: DataFrame, condition, samples: Sequence[str] | None = None) -> list[str]:
    """Sample ids of pedigree rows matching ``condition``, in header order when given."""
    ids = [r[0] for r in pedigree.filter(condition).select("sample_id").distinct().collect()]
    if samples is None:
        return sorted(ids)
    present = set(ids)
    return [s for s in samples if s in present]


def affected_members(pedigree: DataFrame, family_id: str, samples: Sequence[str]) -> list[str]:
    """Affected, sequenced members of a family in header order; none raises."""
    ids = pedigree_ids(pedigree, (F.col("family_id") == family_id)
                       & F.coalesce(F.col("affected"), F.lit(False)), samples)
    if not ids:
        raise SampleError(f"family {family_id!r} has no affected sequenced member")
    return ids


def role_members(pedigree: DataFrame, role: str, samples: Sequence[str],
                 family_id: str | None = None) -> list[str]:
    cond = F.col("role") == role
    if family_id is not None:
        cond = cond & (F.col("family_id") == family_id)
    ids = pedigree_ids(pedigree, cond, samples)
    if not ids:
        raise SampleError(f"no sequenced sample has role {role!r}")
    return ids


def sequenced_trios(pedigree: DataFrame, samples: Sequence[str]) -> list[tuple[str, str, str]]:
    """``(child, mother, father)`` for every child whose trio is fully sequenced."""
    present = set(samples)
    rows = (pedigree.filter(F.col("father_id").isNotNull() & F.col("mother_id").isNotNull())
            .select("sample_id", "mother_id", "father_id").distinct().collect())
    trios = [(r[0], r[1], r[2]) for r in rows
             if r[0] in present and r[1] in present and r[2] in present]
    order = {s: i for i, s in enumerate(samples)}
    return sorted(trios, key=lambda t: order[t[0]])
