"""Runnable inheritance jobs over a data folder holding the cohort tables.

Each job takes ``(spark, data_dir)``; sample roles default to the example
cohort's trio (F01), twins (F02), affected family (F04) and couple (C01) and
can be passed as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.functions.alleles import variant_key
from varloom.jobs import sql_fragments as q
from varloom.jobs.common import report_and_samples, report_rows, table
from varloom.operators import filters as flt
from varloom.operators import inheritance as inh
from varloom.sources.samples import affected_members


def trio_de_novo(spark: SparkSession, data_dir: str, child: str = "F01-1",
                 mother: str = "F01-3", father: str = "F01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.trio_de_novo(df, samples, child, mother, father))


def trio_recessive(spark: SparkSession, data_dir: str, child: str = "F01-1",
                   mother: str = "F01-3", father: str = "F01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.trio_recessive(df, samples, child, mother, father))


def trio_compound_het(spark: SparkSession, data_dir: str, child: str = "F01-1",
                      mother: str = "F01-3", father: str = "F01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.trio_compound_het(df, samples, child, mother, father), "origin")


def trio_dominant(spark: SparkSession, data_dir: str, child: str = "F01-1") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.trio_dominant(df, samples, child))


def trio_clinvar(spark: SparkSession, data_dir: str, child: str = "F01-1") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.trio_clinvar(df, samples, child))


def union_origins(spark: SparkSession, data_dir: str, child: str = "F01-1",
                  mother: str = "F01-3", father: str = "F01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    tagged = inh.tag_trio_origins(df, samples, child, mother, father, with_de_novo=True)
    return tagged.select("row_no", "origin", "gene")


def multi_origin_genes(spark: SparkSession, data_dir: str, child: str = "F01-1",
                       mother: str = "F01-3", father: str = "F01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return inh.multi_origin_genes(df, samples, child, mother, father).select("gene", "n_origins")


def keep_multi_hit_genes(spark: SparkSession, data_dir: str, child: str = "F01-1") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    het = inh.trio_dominant(df, samples, child)
    return report_rows(inh.keep_multi_hit_genes(het))


def _affected(spark: SparkSession, data_dir: str, samples, family_id: str):
    return affected_members(table(spark, data_dir, "cohort_samples"), family_id, samples)


def family_shared_hom(spark: SparkSession, data_dir: str, family_id: str = "F04") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    aff = _affected(spark, data_dir, samples, family_id)
    return report_rows(inh.family_shared_hom(df, samples, aff), "calls")


def family_shared_het(spark: SparkSession, data_dir: str, family_id: str = "F04") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    aff = _affected(spark, data_dir, samples, family_id)
    return report_rows(inh.family_shared_het(df, samples, aff), "calls")


def family_clinvar(spark: SparkSession, data_dir: str, family_id: str = "F04") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    aff = _affected(spark, data_dir, samples, family_id)
    return report_rows(inh.family_clinvar(df, samples, aff))


def couple_shared_het(spark: SparkSession, data_dir: str, mother: str = "C01-1",
                      father: str = "C01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.couple_shared_het(df, samples, mother, father))


def couple_compound_het(spark: SparkSession, data_dir: str, mother: str = "C01-1",
                        father: str = "C01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.couple_compound_het(df, samples, mother, father), "origin")


def couple_x_linked(spark: SparkSession, data_dir: str, mother: str = "C01-1",
                    father: str = "C01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.couple_x_linked(df, samples, mother, father))


def couple_clinvar(spark: SparkSession, data_dir: str, mother: str = "C01-1",
                   father: str = "C01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return report_rows(inh.couple_clinvar(df, samples, mother, father))


def all_trios_de_novo(spark: SparkSession, data_dir: str) -> DataFrame:
    """De novo rows for every child whose mother and father are both sequenced.

    The trio list comes from the pedigree (bounded by the cohort size) and is
    attached as a literal array, so the report is read once and each row is
    tested against every trio without a join or a shuffle.
    """
    from varloom.operators.cohort import all_trios_de_novo as run
    from varloom.sources.samples import sequenced_trios
    df, samples = report_and_samples(spark, data_dir)
    trios = sequenced_trios(table(spark, data_dir, "cohort_samples"), samples)
    return run(df, samples, trios).select("sample_id", "row_no", "chrom", "start", "ref",
                                          "obs", "gene")


# ------------------------------------------------------------------ filters

def filter_pass(spark: SparkSession, data_dir: str, allow_missing: bool = True) -> DataFrame:
    return report_rows(flt.filter_pass(table(spark, data_dir, "variant_report"), allow_missing))


def filter_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(flt.filter_rare(table(spark, data_dir, "variant_report")))


def keep_functional(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(flt.keep_functional(table(spark, data_dir, "variant_report")))


def drop_noncoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(flt.drop_noncoding(table(spark, data_dir, "variant_report")))


def drop_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(flt.drop_by_words(table(spark, data_dir, "variant_report")))


def splice_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(flt.splice_candidates(table(spark, data_dir, "variant_report")))


def filter_pathogenic(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(flt.filter_pathogenic(table(spark, data_dir, "variant_report")))


def filter_chrom(spark: SparkSession, data_dir: str, chrom: str = "X") -> DataFrame:
    return report_rows(flt.filter_chrom(table(spark, data_dir, "variant_report"), chrom))


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(flt.best_candidates(table(spark, data_dir, "variant_report")))


def drop_symbolic_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = table(spark, data_dir, "vcf_records")
    return flt.drop_symbolic_alleles(recs).select("line_no", "chrom", "pos", "ref", "alt")


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare, functional de novo variants of the example child (hg38 profile)."""
    df, samples = report_and_samples(spark, data_dir)
    dn = inh.trio_de_novo(df, samples, "F01-1", "F01-3", "F01-2")
    return report_rows(flt.best_candidates(dn)).withColumn(
        "variant_key", variant_key("chrom", "start", "ref", "obs"))


# ------------------------------------------------- plain-SQL statements of the results
# Each statement restates a job's default result over the tables registered
# as views under their names; tests compare the two.

_C, _M, _F = q.call_of("F01-1"), q.call_of("F01-3"), q.call_of("F01-2")
_CM, _CF = q.call_of("C01-1"), q.call_of("C01-2")

TRIO_DE_NOVO_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report "
                    f"WHERE {q.het(_C)} AND {q.absent(_M)} AND {q.absent(_F)}")
TRIO_RECESSIVE_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report "
                      f"WHERE {q.hom(_C)} AND NOT {q.hom(_M)} AND NOT {q.hom(_F)}")
TRIO_DOMINANT_SQL = f"SELECT {q.REPORT_COLS} FROM variant_report WHERE {q.het(_C)}"
TRIO_CLINVAR_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report "
                    f"WHERE {q.carrier(_C)} AND {q.pathogenic()}")
_TRIO_ORIGIN = (f"CASE WHEN {q.het(_C)} AND {q.het(_M)} AND {q.absent(_F)} THEN 'maternal' "
                f"WHEN {q.het(_C)} AND {q.het(_F)} AND {q.absent(_M)} THEN 'paternal' END")
_TRIO_ORIGIN_DN = _TRIO_ORIGIN[:-4] + (f" WHEN {q.het(_C)} AND {q.absent(_M)} AND {q.absent(_F)} "
                                       "THEN 'de_novo' END")
TRIO_COMPOUND_HET_SQL = (
    f"WITH t AS (SELECT *, {_TRIO_ORIGIN} AS origin, {q.best_hg38()} AS best FROM variant_report), "
    "g AS (SELECT gene FROM t WHERE origin IS NOT NULL AND best AND gene IS NOT NULL "
    "AND gene <> '.' GROUP BY gene HAVING count(DISTINCT origin) = 2) "
    f"SELECT {q.REPORT_COLS}, origin FROM t WHERE origin IS NOT NULL AND gene IN (SELECT gene FROM g)")
UNION_ORIGINS_SQL = (f"SELECT row_no, origin, gene FROM (SELECT *, {_TRIO_ORIGIN_DN} AS origin "
                     "FROM variant_report) WHERE origin IS NOT NULL")
MULTI_ORIGIN_GENES_SQL = (
    f"SELECT gene, CAST(count(DISTINCT origin) AS INTEGER) AS n_origins FROM "
    f"(SELECT gene, {_TRIO_ORIGIN_DN} AS origin FROM variant_report) "
    "WHERE origin IS NOT NULL AND gene IS NOT NULL AND gene <> '.' GROUP BY gene "
    "HAVING count(DISTINCT origin) >= 2")
KEEP_MULTI_HIT_GENES_SQL = (
    f"WITH h AS (SELECT * FROM variant_report WHERE {q.het(_C)}) "
    f"SELECT {q.REPORT_COLS} FROM h WHERE gene IN (SELECT gene FROM h WHERE gene IS NOT NULL "
    "AND gene <> '.' GROUP BY gene HAVING count(*) >= 2)")

_HEADER = "h AS (SELECT string_split(text, chr(9)) AS f FROM vcf_header WHERE text LIKE '#CHROM%')"
_AFFECTED = (_HEADER + ", aff AS (SELECT list_position(h.f, s.sample_id) - 9 AS p FROM "
             "cohort_samples s, h WHERE s.family_id = 'F04' AND s.affected "
             "AND list_position(h.f, s.sample_id) IS NOT NULL)")


def _family_sql(test: str) -> str:
    return (f"WITH {_AFFECTED}, x AS (SELECT r.row_no, bool_and({test}) AS ok, "
            "list(r.calls[aff.p] ORDER BY aff.p) AS calls FROM variant_report r, aff "
            "GROUP BY r.row_no) SELECT r.row_no, r.chrom, r.start, r.\"end\", r.ref, r.obs, r.gene, "
            "x.calls FROM variant_report r JOIN x USING (row_no) WHERE x.ok")


FAMILY_SHARED_HOM_SQL = _family_sql(q.hom("r.calls[aff.p]", "r.alt_index"))
FAMILY_SHARED_HET_SQL = _family_sql(q.het("r.calls[aff.p]", "r.alt_index"))
FAMILY_CLINVAR_SQL = (
    f"WITH {_AFFECTED} SELECT {q.REPORT_COLS} FROM variant_report r WHERE {q.pathogenic()} AND "
    f"EXISTS (SELECT 1 FROM aff WHERE {q.carrier('r.calls[aff.p]', 'r.alt_index')})")

COUPLE_SHARED_HET_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report "
                         f"WHERE {q.het(_CM)} AND {q.het(_CF)}")
_COUPLE_ORIGIN = (f"CASE WHEN {q.het(_CM)} AND {q.absent(_CF)} THEN 'maternal' "
                  f"WHEN {q.het(_CF)} AND {q.absent(_CM)} THEN 'paternal' END")
COUPLE_COMPOUND_HET_SQL = (
    f"WITH t AS (SELECT *, {_COUPLE_ORIGIN} AS origin FROM variant_report WHERE {q.best_couple()}), "
    "g AS (SELECT gene FROM t WHERE origin IS NOT NULL AND gene IS NOT NULL AND gene <> '.' "
    "GROUP BY gene HAVING count(DISTINCT origin) = 2) "
    f"SELECT {q.REPORT_COLS}, origin FROM t WHERE origin IS NOT NULL AND gene IN (SELECT gene FROM g)")
COUPLE_X_LINKED_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report WHERE {q.canon_chrom()} = 'X' "
                       f"AND {q.best_couple()} AND {q.het(_CM)} AND {q.absent(_CF)}")
COUPLE_CLINVAR_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report "
                      f"WHERE ({q.carrier(_CM)} OR {q.carrier(_CF)}) AND {q.pathogenic()}")
ALL_TRIOS_DE_NOVO_SQL = (
    f"WITH {_HEADER}, tr AS (SELECT s.sample_id, list_position(h.f, s.sample_id) - 9 AS cp, "
    "list_position(h.f, s.mother_id) - 9 AS mp, list_position(h.f, s.father_id) - 9 AS fp "
    "FROM cohort_samples s, h WHERE s.father_id IS NOT NULL AND s.mother_id IS NOT NULL) "
    "SELECT tr.sample_id, r.row_no, r.chrom, r.start, r.ref, r.obs, r.gene FROM variant_report r, tr "
    "WHERE tr.cp IS NOT NULL AND tr.mp IS NOT NULL AND tr.fp IS NOT NULL AND "
    f"{q.het('r.calls[tr.cp]', 'r.alt_index')} AND {q.absent('r.calls[tr.mp]', 'r.alt_index')} "
    f"AND {q.absent('r.calls[tr.fp]', 'r.alt_index')}")

_ROWS = f"SELECT {q.REPORT_COLS} FROM variant_report WHERE "
FILTER_PASS_SQL = _ROWS + q.passing()
FILTER_RARE_SQL = _ROWS + q.rare()
KEEP_FUNCTIONAL_SQL = _ROWS + f"coalesce(func IN {q.ALLOW_SQL}, false)"
DROP_NONCODING_SQL = _ROWS + f"NOT coalesce(func IN {q.DENY_SQL}, false)"
DROP_BY_WORDS_SQL = _ROWS + (
    "NOT coalesce(regexp_matches(func, '(^|[^A-Za-z0-9_])(upstream|downstream|intergenic|intronic|"
    "UTR3|UTR5|ncRNA_exonic|ncRNA_intronic|ncRNA_splicing|ncRNA_UTR3|ncRNA_UTR5)([^A-Za-z0-9_]|$)'),"
    " false)")
SPLICE_CANDIDATES_SQL = _ROWS + "coalesce(func IN ('splicing', 'intronic'), false)"
FILTER_PATHOGENIC_SQL = _ROWS + q.pathogenic()
FILTER_CHROM_SQL = _ROWS + f"{q.canon_chrom()} = 'X'"
BEST_CANDIDATES_SQL = _ROWS + q.best_hg38()
DROP_SYMBOLIC_ALLELES_SQL = ("SELECT line_no, chrom, pos, ref, alt FROM vcf_records "
                             "WHERE NOT regexp_matches(alt, '[<\\[\\]]')")
