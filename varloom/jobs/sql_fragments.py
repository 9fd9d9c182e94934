"""SQL text fragments for the plain-SQL statements of what the jobs compute.

The statements beside each job restate its result in portable SQL over the
same tables (registered as views under their table names), so tests can
compare the Spark plan with an independent formulation. These helpers build
the repeated pieces: a sample's position on the ``#CHROM`` line, genotype
classes and lenient frequencies.
"""

from __future__ import annotations


def sample_pos(sample: str) -> str:
    """1-based position of a sample in ``calls`` (its field on the #CHROM line minus 9)."""
    return ("(SELECT list_position(string_split(text, chr(9)), '" + sample + "') - 9 "
            "FROM vcf_header WHERE text LIKE '#CHROM%')")


def call_of(sample: str, calls: str = "calls") -> str:
    return f"{calls}[{sample_pos(sample)}]"


def alleles(call: str) -> str:
    return f"string_split_regex(split_part({call}, ':', 1), '[/|]')"


def dosage(call: str, alt_index: str = "alt_index") -> str:
    return (f"coalesce(len(list_filter({alleles(call)}, lambda x: x = CAST({alt_index} AS VARCHAR))), 0)")


def called(call: str) -> str:
    return f"coalesce(len(list_filter({alleles(call)}, lambda x: x <> '.')), 0)"


def ploidy(call: str) -> str:
    return f"coalesce(len({alleles(call)}), 0)"


def het(call: str, alt_index: str = "alt_index") -> str:
    return f"({called(call)} = 2 AND {dosage(call, alt_index)} = 1)"


def hom(call: str, alt_index: str = "alt_index") -> str:
    p = ploidy(call)
    return f"({p} > 0 AND {called(call)} = {p} AND {dosage(call, alt_index)} = {p})"


def absent(call: str, alt_index: str = "alt_index") -> str:
    return f"({dosage(call, alt_index)} = 0)"


def carrier(call: str, alt_index: str = "alt_index") -> str:
    return f"({dosage(call, alt_index)} > 0)"


def freq(col: str) -> str:
    v = f"TRY_CAST({col} AS DOUBLE)"
    return f"coalesce(CASE WHEN isnan({v}) THEN 0 ELSE {v} END, 0)"


HG38_LIMITS_SQL = (("esp6500siv2_all", 0.005), ("g1000_2015aug_all", 0.005), ("exac03", 0.0001),
                   ("gnomad211_exome", 0.0001), ("gnomad312_genome", 0.0001),
                   ("gnomad30_genome", 0.0001))


def rare(limits=HG38_LIMITS_SQL) -> str:
    return "(" + " AND ".join(f"{freq(c)} < {v}" for c, v in limits) + ")"


def pathogenic(col: str = "clnsig") -> str:
    return (f"coalesce(contains({col}, 'Pathogenic') OR contains({col}, 'Likely_pathogenic'), false)")


def passing(col: str = "filter") -> str:
    return f"coalesce({col} IN ('PASS', '.'), false)"


ALLOW_SQL = "('exonic', 'splicing', 'UTR5', 'ncRNA_exonic', 'ncRNA_splicing')"
DENY_SQL = ("('upstream', 'downstream', 'intergenic', 'intronic', 'UTR3', 'UTR5', 'ncRNA_exonic', "
            "'ncRNA_intronic', 'ncRNA_splicing', 'ncRNA_UTR3', 'ncRNA_UTR5')")


def best_hg38() -> str:
    return f"({passing()} AND {rare()} AND coalesce(func IN {ALLOW_SQL}, false))"


def best_couple() -> str:
    return f"({passing()} AND {rare()} AND NOT coalesce(func IN {DENY_SQL}, false))"


def canon_chrom(col: str = "chrom") -> str:
    s = f"regexp_replace({col}, '^chr', '')"
    return f"(CASE WHEN {s} = 'M' THEN 'MT' ELSE {s} END)"


def key(chrom: str = "chrom", start: str = "start", ref: str = "ref", obs: str = "obs") -> str:
    return f"concat_ws('-', {canon_chrom(chrom)}, CAST({start} AS VARCHAR), {ref}, {obs})"


REPORT_COLS = "row_no, chrom, start, \"end\", ref, obs, gene"


def normalized(pos: str, ref: str, alt: str) -> str:
    """SQL select list ``start, end, ref, alt`` of the start/end allele form."""
    r, a = f"upper({ref})", f"upper({alt})"
    ap = f"(length({a}) < length({r}) AND starts_with({r}, {a}))"
    rp = f"(length({r}) < length({a}) AND starts_with({a}, {r}))"
    return (f"CASE WHEN {ap} THEN {pos} + length({a}) WHEN {rp} THEN {pos} + length({r}) - 1 "
            f"ELSE {pos} END AS start, "
            f"CASE WHEN {ap} THEN {pos} + length({r}) - 1 WHEN {rp} THEN {pos} + length({r}) - 1 "
            f"ELSE {pos} + length({r}) - 1 END AS \"end\", "
            f"CASE WHEN {ap} THEN substr({r}, length({a}) + 1) WHEN {rp} THEN '-' ELSE {r} END AS ref, "
            f"CASE WHEN {ap} THEN '-' WHEN {rp} THEN substr({a}, length({r}) + 1) ELSE {a} END AS alt")


def vcf_alleles_cte(extra: str = "") -> str:
    """CTE ``alleles``: normalised concrete ALTs of vcf_records (``.``, ``*``, symbolic skipped)."""
    return (
        "exploded AS (SELECT line_no, chrom, pos, ref, " + (extra + ", " if extra else "")
        + "unnest(string_split(alt, ',')) AS a, "
        "generate_subscripts(string_split(alt, ','), 1) AS alt_index FROM vcf_records), "
        "alleles AS (SELECT line_no, CAST(alt_index AS INTEGER) AS alt_index, "
        + canon_chrom("chrom") + " AS chrom, " + normalized("pos", "ref", "a")
        + (", " + extra if extra else "")
        + " FROM exploded WHERE a <> '.' AND a <> '*' AND NOT regexp_matches(a, '[<\\[\\]]'))")
