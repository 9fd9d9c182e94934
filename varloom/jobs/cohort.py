"""Runnable cohort, twin and reshaping jobs over a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.alleles import canonical_chrom, variant_key
from varloom.jobs import sql_fragments as q
from varloom.jobs.common import report_and_samples, report_rows, table
from varloom.operators import cohort as coh
from varloom.operators import ordering, reshape, sparse
from varloom.operators import filters as flt
from varloom.session import fresh_path
from varloom.sources import databases as dbs
from varloom.sources.samples import header_samples, role_members

log = logging.getLogger(__name__)


def _records_and_samples(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, "vcf_records"), header_samples(table(spark, data_dir, "vcf_header"))


# -------------------------------------------------------------- VCF alleles

def split_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.split_alleles(table(spark, data_dir, "vcf_records"))


def clean_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    alleles = reshape.split_alleles(table(spark, data_dir, "vcf_records"))
    return reshape.clean_alleles(alleles).select("line_no", "alt_index", "chrom", "pos", "ref", "alt")


def normalize_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.vcf_alleles(table(spark, data_dir, "vcf_records"))


def cohort_allele_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.cohort_allele_fraction(table(spark, data_dir, "vcf_records"))


def extract_sample(spark: SparkSession, data_dir: str, sample: str = "F02-4") -> DataFrame:
    records, samples = _records_and_samples(spark, data_dir)
    return reshape.extract_sample(records, samples, sample).select(
        "line_no", "chrom", "pos", "ref", "alt", "call")


def contrast_cases_controls(spark: SparkSession, data_dir: str, group: str = "CC1") -> DataFrame:
    records, samples = _records_and_samples(spark, data_dir)
    ped = table(spark, data_dir, "cohort_samples")
    cases = role_members(ped, "case", samples, group)
    controls = role_members(ped, "control", samples, group)
    return coh.contrast_cases_controls(records, samples, cases, controls).select(
        "line_no", "chrom", "pos")


def clinvar_carrier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    records, samples = _records_and_samples(spark, data_dir)
    alleles = reshape.normalize_alleles(
        reshape.split_alleles(records, keep=("line_no", "chrom", "pos", "ref", "calls")))
    clinvar = dbs.latest_release(dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records")))
    return coh.clinvar_carrier_screen(alleles, samples, clinvar)


# ------------------------------------------------------------ report shapes

def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    good, _ = reshape.read_report(df, samples)
    return good.select("row_no", "chrom", "start", "end", "ref", "obs", "alt_index", "gene",
                       "func", "calls")


def add_variant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    df = reshape.add_variant_key(table(spark, data_dir, "variant_report"))
    return df.select("row_no", "variant_key")


def select_samples(spark: SparkSession, data_dir: str,
                   keep: tuple[str, ...] = ("F01-1", "F01-3", "F01-2")) -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return reshape.select_samples(df, samples, list(keep)).select("row_no", "calls")


def classify_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return reshape.classify_genotypes(df, samples)


def split_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return reshape.split_by_sample(df, samples).select("row_no", "sample_id", "call")


def cdna_to_hgvs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.cdna_to_hgvs(table(spark, data_dir, "variant_report")).select("row_no", "aa_change")


def sort_by_locus(spark: SparkSession, data_dir: str) -> DataFrame:
    df = table(spark, data_dir, "variant_report").select("row_no", "chrom", "start", "ref", "obs")
    return ordering.sort_by_locus(df).select("rank", "row_no")


def restore_order(spark: SparkSession, data_dir: str, child: str = "F01-1",
                  mother: str = "F01-3", father: str = "F01-2") -> DataFrame:
    """The child's carrier rows after the parents are attached, back in input order."""
    df, samples = report_and_samples(spark, data_dir)
    joined = sparse.attach_relatives(df, samples, child, mother, father)
    return ordering.restore_order(joined.select("row_no")).select("rank", "row_no")


# ------------------------------------------------------------- key filters

def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    report = table(spark, data_dir, "variant_report")
    clinvar = dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records"))
    keys = clinvar.select(variant_key("chrom", "start", "ref", "alt").alias("variant_key"))
    return report_rows(flt.filter_by_keys(reshape.add_variant_key(report), keys))


def filter_by_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    report = table(spark, data_dir, "variant_report")
    genes = (table(spark, data_dir, "gene_scores").filter(F.col("ddg2p_category").isNotNull())
             .select("gene"))
    return report_rows(flt.filter_by_genes(report, genes))


def panel_candidates(spark: SparkSession, data_dir: str,
                     panel: str = "intellectual_disability_genes") -> DataFrame:
    report = table(spark, data_dir, "variant_report")
    regions = dbs.read_regions(table(spark, data_dir, "region_tracks"))
    genes = regions.filter(F.col("track") == panel).select(F.col("name").alias("gene"))
    return report_rows(flt.filter_by_genes(flt.best_candidates(report), genes))


# ------------------------------------------------------------ twins, cases

TWINS = ("F02-1", "F02-4")
TWIN_PARENTS = ("F02-3", "F02-2")


def shared_keys(spark: SparkSession, data_dir: str, a: str = "F02-1", b: str = "F02-4") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return coh.shared_keys(df, samples, a, b)


def discordant_keys(spark: SparkSession, data_dir: str, a: str = "F02-1",
                    b: str = "F02-4") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return coh.discordant_keys(df, samples, a, b)


def intersect_affected(spark: SparkSession, data_dir: str, group: str = "CC1") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    cases = role_members(table(spark, data_dir, "cohort_samples"), "case", samples, group)
    return coh.intersect_affected(df, samples, cases).select("sample_id", "row_no")


def attach_relatives(spark: SparkSession, data_dir: str, child: str = "F01-1",
                     mother: str = "F01-3", father: str = "F01-2") -> DataFrame:
    df, samples = report_and_samples(spark, data_dir)
    return sparse.attach_relatives(df, samples, child, mother, father).select(
        "row_no", "child_call", "mother_call", "father_call")


def _sparse_joined(spark, data_dir, proband, mother, father):
    df, samples = report_and_samples(spark, data_dir)
    return sparse.attach_relatives(df, samples, proband, mother, father)


def sparse_de_novo(spark: SparkSession, data_dir: str, proband: str = "F02-1",
                   mother: str = "F02-3", father: str = "F02-2") -> DataFrame:
    return report_rows(sparse.sparse_de_novo(_sparse_joined(spark, data_dir, proband, mother, father)))


def sparse_x_linked(spark: SparkSession, data_dir: str, proband: str = "F02-1",
                    mother: str = "F02-3", father: str = "F02-2") -> DataFrame:
    return report_rows(sparse.sparse_x_linked(_sparse_joined(spark, data_dir, proband, mother, father)))


def sparse_recessive(spark: SparkSession, data_dir: str, proband: str = "F02-1",
                     mother: str = "F02-3", father: str = "F02-2") -> DataFrame:
    return report_rows(sparse.sparse_recessive(_sparse_joined(spark, data_dir, proband, mother, father)))


def sparse_compound_het(spark: SparkSession, data_dir: str, proband: str = "F02-1",
                        mother: str = "F02-3", father: str = "F02-2") -> DataFrame:
    joined = _sparse_joined(spark, data_dir, proband, mother, father)
    return report_rows(sparse.sparse_compound_het(joined), "origin")


def _twin_results(spark, data_dir, twins, mother, father):
    df, samples = report_and_samples(spark, data_dir)
    return sparse.twin_results(df, samples, twins, mother, father), samples


def twin_discordant(spark: SparkSession, data_dir: str, twins: tuple[str, str] = TWINS,
                    mother: str = "F02-3", father: str = "F02-2") -> DataFrame:
    results, _ = _twin_results(spark, data_dir, twins, mother, father)
    return sparse.twin_discordant(results, *twins).select("sample_id", "model", "row_no")


def twin_concordant(spark: SparkSession, data_dir: str, twins: tuple[str, str] = TWINS,
                    mother: str = "F02-3", father: str = "F02-2") -> DataFrame:
    results, samples = _twin_results(spark, data_dir, twins, mother, father)
    return sparse.twin_concordant(results, samples, *twins).select("model", "row_no",
                                                                    "sibling_call")


# ------------------------------------------------------- databases as tables

def build_clinvar_db(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records"))


def summarize_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.summarize_bins(dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records")))


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbs.read_hits(table(spark, data_dir, "annotation_hits"))


def dedupe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbs.dedupe_hits(table(spark, data_dir, "annotation_hits")).select(
        "db", "chrom", "start", "end", "ref", "obs", "line_no", "value")


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbs.read_regions(table(spark, data_dir, "region_tracks")).select(
        "track", "chrom", "start", "end", "name", "score")


def import_site_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of a site list; short lines are written beside them, with their field counts."""
    sites, short = dbs.import_site_list(table(spark, data_dir, "site_lines"))
    path = fresh_path(spark, "short_site_lines")
    short.write.parquet(path)
    log.info("short site lines written to %s", path)
    return sites


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from varloom.operators.annotate import reconcile_tables as run
    keys = ["chrom", "start", "end", "ref", "obs"]
    report = table(spark, data_dir, "variant_report").withColumn("chrom", canonical_chrom("chrom"))
    hits = table(spark, data_dir, "annotation_hits").withColumn("chrom", canonical_chrom("chrom"))
    return run(report, hits, keys, ("report", "hits"))


# ------------------------------------------------- plain-SQL statements of the results
# Each statement restates a job's default result over the tables registered
# as views under their names; tests compare the two.

_HEADER = "h AS (SELECT string_split(text, chr(9)) AS f FROM vcf_header WHERE text LIKE '#CHROM%')"
_SPLIT = ("SELECT line_no, chrom, pos, ref, unnest(string_split(alt, ',')) AS alt, "
          "CAST(generate_subscripts(string_split(alt, ','), 1) AS INTEGER) AS alt_index FROM vcf_records")

SPLIT_ALLELES_SQL = f"SELECT line_no, alt_index, chrom, pos, ref, alt FROM ({_SPLIT})"
CLEAN_ALLELES_SQL = (
    "SELECT line_no, alt_index, chrom, pos, "
    "CASE WHEN length(ref) = 1 AND length(alt) = 1 AND NOT regexp_matches(upper(ref), '^[ACGT]$') "
    "THEN '0' ELSE upper(ref) END AS ref, "
    "CASE WHEN length(ref) = 1 AND length(alt) = 1 AND NOT regexp_matches(upper(alt), '^[ACGT]$') "
    f"THEN '0' ELSE upper(alt) END AS alt FROM ({_SPLIT}) WHERE alt <> '.'")
NORMALIZE_ALLELES_SQL = (f"WITH {q.vcf_alleles_cte()} "
                         "SELECT line_no, alt_index, chrom, start, \"end\", ref, alt FROM alleles")
COHORT_ALLELE_FRACTION_SQL = (
    "WITH g AS (SELECT line_no, flatten(list_transform(calls, lambda c: "
    "string_split_regex(split_part(c, ':', 1), '[/|]'))) AS al, alt FROM vcf_records), "
    "c AS (SELECT line_no, list_filter(al, lambda x: x <> '.') AS called, "
    "generate_subscripts(string_split(alt, ','), 1) AS alt_index FROM g) "
    "SELECT line_no, CAST(alt_index AS INTEGER) AS alt_index, CASE WHEN len(called) > 0 THEN "
    "len(list_filter(called, lambda x: x = CAST(alt_index AS VARCHAR))) / len(called) END "
    "AS allele_fraction FROM c")
EXTRACT_SAMPLE_SQL = (
    f"SELECT line_no, chrom, pos, ref, alt, {q.call_of('F02-4')} AS call FROM vcf_records "
    f"WHERE len(list_filter({q.alleles(q.call_of('F02-4'))}, lambda x: TRY_CAST(x AS INTEGER) > 0)) > 0")
_GT = ("CASE WHEN len(list_filter(string_split_regex(split_part({c}, ':', 1), '[/|]'), "
       "lambda x: x = '.')) = 0 THEN array_to_string(list_sort(string_split_regex("
       "split_part({c}, ':', 1), '[/|]')), '/') END")
CONTRAST_CASES_CONTROLS_SQL = (
    f"WITH {_HEADER}, s AS (SELECT role, list_position(h.f, sample_id) - 9 AS p FROM cohort_samples, h "
    "WHERE family_id = 'CC1' AND role IN ('case', 'control') AND list_position(h.f, sample_id) IS NOT NULL), "
    "g AS (SELECT r.line_no, s.role, " + _GT.format(c="r.calls[s.p]") + " AS gt FROM vcf_records r, s) "
    "SELECT line_no, chrom, pos FROM vcf_records WHERE line_no IN (SELECT a.line_no FROM g a "
    "WHERE a.role = 'case' AND a.gt IS NOT NULL AND NOT EXISTS (SELECT 1 FROM g b WHERE "
    "b.line_no = a.line_no AND b.role = 'control' AND b.gt = a.gt))")
CLINVAR_CARRIER_SCREEN_SQL = (
    f"WITH {_HEADER}, {q.vcf_alleles_cte('calls')}, "
    "cv_x AS (SELECT line_no, release, chrom AS c0, pos, ref AS r0, info, "
    "unnest(string_split(alt, ',')) AS a FROM clinvar_records), "
    f"cv AS (SELECT line_no, release, {q.canon_chrom('c0')} AS chrom, {q.normalized('pos', 'r0', 'a')}, "
    "regexp_extract(info, '(^|;)CLNSIG=([^;]*)', 2) AS sig, regexp_matches(info, '(^|;)CLNSIG=') AS has_sig "
    "FROM cv_x), latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chrom, start, "
    "\"end\", ref, alt ORDER BY release DESC, line_no DESC) AS rn FROM cv) WHERE rn = 1 AND has_sig), "
    "hit AS (SELECT a.*, l.sig FROM alleles a JOIN latest l USING (chrom, start, \"end\", ref, alt) "
    f"WHERE {q.pathogenic('l.sig')}), s AS (SELECT unnest(h.f[10:]) AS sample_id, "
    "generate_subscripts(h.f[10:], 1) AS p FROM h) "
    "SELECT DISTINCT s.sample_id, hit.chrom, hit.start, hit.\"end\", hit.ref, hit.alt, hit.sig AS clnsig "
    f"FROM hit, s WHERE {q.carrier('hit.calls[s.p]', 'hit.alt_index')}")

_SAMPLES = f"{_HEADER}, s AS (SELECT unnest(h.f[10:]) AS sample_id, generate_subscripts(h.f[10:], 1) AS p FROM h)"
ADD_VARIANT_KEY_SQL = f"SELECT row_no, {q.key()} AS variant_key FROM variant_report"
SELECT_SAMPLES_SQL = (f"SELECT row_no, [{q.call_of('F01-1')}, {q.call_of('F01-3')}, "
                      f"{q.call_of('F01-2')}] AS calls FROM variant_report")
CLASSIFY_GENOTYPES_SQL = (
    f"WITH {_SAMPLES} SELECT r.row_no, s.sample_id, CAST({q.dosage('r.calls[s.p]', 'r.alt_index')} "
    f"AS INTEGER) AS dosage, CASE WHEN {q.absent('r.calls[s.p]', 'r.alt_index')} THEN 'absent' "
    f"WHEN {q.het('r.calls[s.p]', 'r.alt_index')} THEN 'het' WHEN {q.hom('r.calls[s.p]', 'r.alt_index')} "
    "THEN 'hom' ELSE 'carrier' END AS class FROM variant_report r, s")
SPLIT_BY_SAMPLE_SQL = (
    f"WITH {_SAMPLES} SELECT r.row_no, s.sample_id, r.calls[s.p] AS call FROM variant_report r, s "
    f"WHERE {q.carrier('r.calls[s.p]', 'r.alt_index')}")
CDNA_TO_HGVS_SQL = ("SELECT row_no, regexp_replace(aa_change, '(c\\.)([ACGT])([0-9]+)([ACGT])([:,]|$)', "
                    "'\\1\\3\\2>\\4\\5', 'g') AS aa_change FROM variant_report")
SORT_BY_LOCUS_SQL = ("SELECT row_number() OVER (ORDER BY chrom COLLATE C, start, ref COLLATE C, "
                     "obs COLLATE C, row_no) AS rank, row_no FROM variant_report")
RESTORE_ORDER_SQL = (f"SELECT row_number() OVER (ORDER BY row_no) AS rank, row_no FROM variant_report "
                     f"WHERE {q.carrier(q.call_of('F01-1'))}")
_CV_KEYS = (
    "cvx AS (SELECT chrom AS c0, pos, ref AS r0, unnest(string_split(alt, ',')) AS a FROM clinvar_records), "
    f"cvk AS (SELECT {q.canon_chrom('c0')} AS chrom, {q.normalized('pos', 'r0', 'a')} FROM cvx)")
FILTER_BY_KEYS_SQL = (
    f"WITH {_CV_KEYS} SELECT {q.REPORT_COLS} FROM variant_report WHERE {q.key()} IN "
    "(SELECT concat_ws('-', chrom, CAST(start AS VARCHAR), ref, alt) FROM cvk)")
FILTER_BY_GENES_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report WHERE gene IN "
                       "(SELECT gene FROM gene_scores WHERE ddg2p_category IS NOT NULL)")
PANEL_CANDIDATES_SQL = (f"SELECT {q.REPORT_COLS} FROM variant_report WHERE {q.best_hg38()} AND gene IN "
                        "(SELECT trim(name) FROM region_tracks WHERE track = 'intellectual_disability_genes')")
_A, _B = q.call_of("F02-1"), q.call_of("F02-4")
_TWIN_FLAGS = (f"f AS (SELECT {q.key()} AS variant_key, bool_or({q.carrier(_A)}) AS in_a, "
               f"bool_or({q.carrier(_B)}) AS in_b FROM variant_report GROUP BY 1)")
SHARED_KEYS_SQL = f"WITH {_TWIN_FLAGS} SELECT variant_key FROM f WHERE in_a AND in_b"
DISCORDANT_KEYS_SQL = (f"WITH {_TWIN_FLAGS} SELECT variant_key, CASE WHEN in_a THEN 'F02-1' ELSE 'F02-4' END "
                       "AS carrier FROM f WHERE in_a <> in_b")
INTERSECT_AFFECTED_SQL = (
    f"WITH {_HEADER}, s AS (SELECT sample_id, list_position(h.f, sample_id) - 9 AS p FROM cohort_samples, h "
    "WHERE family_id = 'CC1' AND role = 'case' AND list_position(h.f, sample_id) IS NOT NULL), "
    f"c AS (SELECT s.sample_id, r.row_no, {q.key('r.chrom', 'r.start', 'r.ref', 'r.obs')} AS k "
    f"FROM variant_report r, s WHERE {q.carrier('r.calls[s.p]', 'r.alt_index')}) "
    "SELECT sample_id, row_no FROM c WHERE k IN (SELECT k FROM c GROUP BY k "
    "HAVING count(DISTINCT sample_id) = (SELECT count(*) FROM s))")
_C1, _M1, _F1 = q.call_of("F01-1"), q.call_of("F01-3"), q.call_of("F01-2")
ATTACH_RELATIVES_SQL = (
    f"SELECT row_no, {_C1} AS child_call, CASE WHEN {q.carrier(_M1)} THEN {_M1} ELSE '.' END AS mother_call, "
    f"CASE WHEN {q.carrier(_F1)} THEN {_F1} ELSE '.' END AS father_call FROM variant_report "
    f"WHERE {q.carrier(_C1)}")


def _sparse_rows(proband: str, mother: str, father: str) -> str:
    p, m, f = q.call_of(proband), q.call_of(mother), q.call_of(father)
    mm = f"CASE WHEN {q.carrier(m)} THEN {m} ELSE '.' END"
    ff = f"CASE WHEN {q.carrier(f)} THEN {f} ELSE '.' END"
    return (f"SELECT *, {p} AS pc, {mm} AS mc, {ff} AS fc, {q.key()} AS variant_key "
            f"FROM variant_report WHERE {q.carrier(p)}")


def _sparse_models(rows: str, group: str = "") -> str:
    """Long table (model, row_no, origin, ...) of the four sparse models over ``rows``."""
    de_novo = f"{q.het('pc')} AND {q.absent('mc')} AND {q.absent('fc')}"
    x_linked = (f"{q.canon_chrom()} = 'X' AND {q.hom('pc')} AND NOT {q.hom('mc')} "
                f"AND {q.absent('fc')}")
    recessive = f"{q.hom('pc')} AND NOT {q.hom('mc')} AND NOT {q.hom('fc')}"
    origin = (f"CASE WHEN {de_novo} THEN 'de_novo' WHEN {q.het('pc')} AND {q.carrier('mc')} AND "
              f"{q.absent('fc')} THEN 'maternal' WHEN {q.het('pc')} AND {q.carrier('fc')} AND "
              f"{q.absent('mc')} THEN 'paternal' END")
    g = f"{group}, " if group else ""
    return (
        f"WITH rows AS ({rows}), o AS (SELECT *, {origin} AS origin FROM rows), "
        f"genes AS (SELECT {g}gene FROM o WHERE origin IS NOT NULL AND gene IS NOT NULL AND gene <> '.' "
        f"GROUP BY {g}gene HAVING count(DISTINCT origin) >= 2) "
        f"SELECT 'de_novo' AS model, * EXCLUDE (origin), NULL AS origin FROM o WHERE {de_novo} "
        f"UNION ALL SELECT 'x_linked', * EXCLUDE (origin), NULL FROM o WHERE {x_linked} "
        f"UNION ALL SELECT 'recessive', * EXCLUDE (origin), NULL FROM o WHERE {recessive} "
        f"UNION ALL SELECT 'compound_het', * EXCLUDE (origin), origin FROM o WHERE origin IS NOT NULL "
        f"AND ({g}gene) IN (SELECT ({g}gene) FROM genes)")


_F02 = _sparse_models(_sparse_rows("F02-1", "F02-3", "F02-2"))
SPARSE_DE_NOVO_SQL = f"SELECT {q.REPORT_COLS} FROM ({_F02}) WHERE model = 'de_novo'"
SPARSE_X_LINKED_SQL = f"SELECT {q.REPORT_COLS} FROM ({_F02}) WHERE model = 'x_linked'"
SPARSE_RECESSIVE_SQL = f"SELECT {q.REPORT_COLS} FROM ({_F02}) WHERE model = 'recessive'"
SPARSE_COMPOUND_HET_SQL = f"SELECT {q.REPORT_COLS}, origin FROM ({_F02}) WHERE model = 'compound_het'"
_TWINS = (f"SELECT 'F02-1' AS sample_id, * FROM ({_sparse_rows('F02-1', 'F02-3', 'F02-2')}) "
          f"UNION ALL SELECT 'F02-4', * FROM ({_sparse_rows('F02-4', 'F02-3', 'F02-2')})")
_TWIN_RESULTS = _sparse_models(_TWINS, "sample_id")
TWIN_DISCORDANT_SQL = (
    f"WITH t AS ({_TWIN_RESULTS}) SELECT a.sample_id, a.model, a.row_no FROM t a WHERE NOT EXISTS "
    "(SELECT 1 FROM t b WHERE b.sample_id <> a.sample_id AND b.model = a.model "
    "AND b.variant_key = a.variant_key)")
TWIN_CONCORDANT_SQL = (
    f"WITH t AS ({_TWIN_RESULTS}) SELECT a.model, a.row_no, {q.call_of('F02-4', 'a.calls')} AS sibling_call "
    "FROM t a WHERE a.sample_id = 'F02-1' AND EXISTS (SELECT 1 FROM t b WHERE b.sample_id = 'F02-4' "
    "AND b.model = a.model AND b.variant_key = a.variant_key)")

_CLINVAR_DB = (
    "cx AS (SELECT line_no, release, chrom AS c0, pos, ref AS r0, info, unnest(string_split(alt, ',')) AS a "
    "FROM clinvar_records), "
    f"db AS (SELECT line_no, release, {q.canon_chrom('c0')} AS chrom, {q.normalized('pos', 'r0', 'a')}, "
    + ", ".join(f"CASE WHEN regexp_matches(info, '(^|;){t}=') THEN regexp_extract(info, '(^|;){t}=([^;]*)', 2) "
                f"END AS {n}" for t, n in (("ALLELEID", "clnalleleid"), ("CLNDN", "clndn"),
                                           ("CLNDISDB", "clndisdb"), ("CLNREVSTAT", "clnrevstat"),
                                           ("CLNSIG", "clnsig")))
    + " FROM cx)")
BUILD_CLINVAR_DB_SQL = f"WITH {_CLINVAR_DB} SELECT * FROM db"
SUMMARIZE_BINS_SQL = (f"WITH {_CLINVAR_DB} SELECT chrom, CAST(floor(start / 1000) * 1000 AS BIGINT) AS bin, "
                      "count(*) AS n_rows, min(start) AS min_start, max(\"end\") AS max_end FROM db GROUP BY 1, 2")
READ_HITS_SQL = ("SELECT line_no, db, CASE WHEN value = '' THEN NULL ELSE value END AS value, chrom, start, "
                 "\"end\", ref, obs FROM annotation_hits WHERE NOT ends_with(source_file, '_filtered') "
                 "AND NOT ends_with(source_file, '.log')")
DEDUPE_HITS_SQL = ("SELECT db, chrom, start, \"end\", ref, obs, line_no, value FROM (SELECT *, row_number() "
                   "OVER (PARTITION BY db, chrom, start, \"end\", ref, obs ORDER BY line_no DESC) AS rn "
                   "FROM annotation_hits) WHERE rn = 1")
READ_REGIONS_SQL = (f"SELECT track, {q.canon_chrom()} AS chrom, start + 1 AS start, \"end\", trim(name) AS name, "
                    "score FROM region_tracks")
IMPORT_SITE_LIST_SQL = (
    "WITH t AS (SELECT line_no, string_split(regexp_replace(text, '[\\r\\n]+$', ''), chr(9)) AS f "
    "FROM site_lines WHERE NOT starts_with(text, '#')) SELECT line_no, f[1] AS chrom, "
    "TRY_CAST(f[2] AS BIGINT) AS pos, f[3] AS id, f[4] AS ref, f[5] AS alt, f[6] AS score FROM t WHERE len(f) >= 6")
RECONCILE_TABLES_SQL = (
    f"WITH a AS (SELECT {q.canon_chrom()} AS chrom, start, \"end\", ref, obs FROM variant_report), "
    f"b AS (SELECT {q.canon_chrom()} AS chrom, start, \"end\", ref, obs FROM annotation_hits), "
    "ka AS (SELECT DISTINCT * FROM a), kb AS (SELECT DISTINCT * FROM b) "
    "SELECT 'report' AS side, (SELECT count(*) FROM a) AS n_rows, (SELECT count(*) FROM ka) AS n_keys, "
    "(SELECT count(*) FROM (SELECT * FROM ka EXCEPT SELECT * FROM kb)) AS n_unmatched "
    "UNION ALL SELECT 'hits', (SELECT count(*) FROM b), (SELECT count(*) FROM kb), "
    "(SELECT count(*) FROM (SELECT * FROM kb EXCEPT SELECT * FROM ka))")
READ_REPORT_SQL = (
    f"WITH {_HEADER} SELECT row_no, chrom, start, \"end\", ref, obs, alt_index, gene, func, "
    "list_transform(calls, lambda c, i: {'sample_id': h.f[9 + i], 'raw': c}) AS calls "
    "FROM variant_report, h WHERE len(calls) = len(h.f) - 9")
