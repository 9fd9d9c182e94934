"""Runnable cohort screens: pedigree checks, gene burden, reclassified alleles, report counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.alleles import IDENTITY
from varloom.jobs import reports as report_jobs
from varloom.jobs import sql_fragments as q
from varloom.jobs.common import report_and_samples, table
from varloom.operators import annotate, relatedness, screening
from varloom.operators import cohort as coh
from varloom.operators.coding import coding_changes
from varloom.operators.filters import best_condition, rare_condition
from varloom.operators.genes import gene_context_by_locus
from varloom.operators.reshape import normalize_alleles, split_alleles, vcf_alleles
from varloom.plans.profiles import CASE_CONTROL_HG19, FAMILY_HG19, TWIN_HG19
from varloom.plans.reports import ALL, BEST, SPLICE
from varloom.session import fresh_path, reliable_checkpoint
from varloom.sources import databases as dbs
from varloom.sources.samples import header_samples, role_members, sequenced_trios
from varloom.sources.variant_list import read_variant_list as parse_variant_list

TRIO_REPORT_GROUPS = [(model, tier) for model in ("de_novo", "recessive", "compound_het")
                      for tier in (ALL, SPLICE, BEST)] + [("dominant", SPLICE), ("dominant", BEST), ("clinvar", ALL)]
# Strict frequency limits of the case/control report, by hit database.
CASE_CONTROL_DATABASE_LIMITS = {"esp6500siv2_all": 0.005, "1000g2015aug_all": 0.005, "exac03": 0.001,
                                "gnomad211_exome": 0.001, "gnomad312_genome": 0.001}
CODING_OR_SPLICING = ["exonic", "splicing", "exonic;splicing"]
HG19_PROFILES = {"family": FAMILY_HG19, "twin": TWIN_HG19, "case_control": CASE_CONTROL_HG19}


def _samples(spark: SparkSession, data_dir: str) -> list[str]:
    return header_samples(table(spark, data_dir, "vcf_header"))


def _alleles_with_calls(records: DataFrame) -> DataFrame:
    return normalize_alleles(split_alleles(records, keep=("line_no", "chrom", "pos", "ref", "calls")))


def _counted(rows: DataFrame, groups: Iterable[tuple[str, str]], names: Sequence[str]) -> DataFrame:
    """Rows per group, with a zero for groups that have none."""
    every = rows.sparkSession.createDataFrame(list(groups), ", ".join(f"{name} string" for name in names))
    counts = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n_rows"))
    return every.join(F.broadcast(counts), list(names), "left").select(*names, F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def trio_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the trio report per model and tier, empty ones included."""
    return _counted(report_jobs.trio_report(spark, data_dir), TRIO_REPORT_GROUPS, ("model", "tier"))


def check_pedigrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each sequenced child's genotypes contradict its recorded parents."""
    samples = _samples(spark, data_dir)
    trios = sequenced_trios(table(spark, data_dir, "cohort_samples"), samples)
    return screening.check_pedigrees(table(spark, data_dir, "vcf_records"), samples, trios)


def gene_burden(spark: SparkSession, data_dir: str, group: str = "CC1") -> DataFrame:
    """Cases and controls with a rare functional variant in each gene, with Fisher's exact test."""
    report, samples = report_and_samples(spark, data_dir)
    pedigree = table(spark, data_dir, "cohort_samples")
    return screening.gene_burden(report, samples, role_members(pedigree, "case", samples, group),
                                 role_members(pedigree, "control", samples, group))


def reclassified_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who carry an allele that the newest clinical release has made pathogenic."""
    database = dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records"))
    changed = screening.newly_pathogenic(database).select(*IDENTITY, "old_clnsig", "new_clnsig")
    return screening.carriers_of(_alleles_with_calls(table(spark, data_dir, "vcf_records")),
                                 _samples(spark, data_dir), changed)


def extra_sample_report(spark: SparkSession, data_dir: str, extra: Sequence[str] = ("N001", "N003"),
                        group: str = "CC1") -> DataFrame:
    """What chosen further samples carry on the lines that set the cases apart from the controls."""
    samples = _samples(spark, data_dir)
    pedigree = table(spark, data_dir, "cohort_samples")
    lines = coh.contrast_cases_controls(
        table(spark, data_dir, "vcf_records"), samples, role_members(pedigree, "case", samples, group),
        role_members(pedigree, "control", samples, group))
    columns = ["alt_index", *IDENTITY]
    carried = coh.carriers_long(_alleles_with_calls(lines), samples, extra, "line_no", columns)
    hits = table(spark, data_dir, "annotation_hits")
    clinical = dbs.latest_release(dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records")))
    known = annotate.annotate_hits(carried, hits, "gnomad312_genome", "gnomad312_genome")
    return (annotate.annotate_exact(known, clinical, ["clnsig"])
            .select("sample_id", "line_no", *columns, "gnomad312_genome", "clnsig"))


def case_control_counts(spark: SparkSession, data_dir: str, group: str = "CC1") -> DataFrame:
    """Rows that all cases share on the lines that set them apart, counted per case and tier.

    The tier ``best`` holds rare alleles that touch a coding base or a splice
    site. Only the shared alleles are annotated.
    """
    samples = _samples(spark, data_dir)
    pedigree = table(spark, data_dir, "cohort_samples")
    cases = role_members(pedigree, "case", samples, group)
    lines = coh.contrast_cases_controls(table(spark, data_dir, "vcf_records"), samples, cases,
                                        role_members(pedigree, "control", samples, group))
    carried = coh.carriers_long(_alleles_with_calls(lines), samples, cases, "line_no", IDENTITY)
    per_case = carried.groupBy(*IDENTITY, "sample_id").agg(F.count(F.lit(1)).alias("n"))
    # One small row per identity and case, whatever the number of repeated lines.
    shared = reliable_checkpoint(per_case.groupBy(*IDENTITY).agg(
        F.collect_list(F.struct("sample_id", "n")).alias("carriers")).filter(F.size("carriers") == len(cases)))
    limits = CASE_CONTROL_DATABASE_LIMITS
    hits = table(spark, data_dir, "annotation_hits")
    rare = annotate.combine_hits(shared, hits, list(limits), distinct_input=True).filter(rare_condition(limits)).select(*IDENTITY)
    context = gene_context_by_locus(shared.select("chrom", "start", "end").distinct(), table(spark, data_dir, "transcripts"))
    functional = context.filter(F.col("func").isin(CODING_OR_SPLICING)).select("chrom", "start", "end")
    best = shared.join(rare, IDENTITY, "left_semi").join(functional, ["chrom", "start", "end"], "left_semi")
    rows = (shared.withColumn("tier", F.lit(ALL)).unionByName(best.withColumn("tier", F.lit(BEST)))
            .select("tier", F.inline("carriers")))
    every = spark.createDataFrame([(case, tier) for case in cases for tier in (ALL, BEST)], "sample_id string, tier string")
    counts = rows.groupBy("sample_id", "tier").agg(F.sum("n").alias("n_rows"))
    return every.join(F.broadcast(counts), ["sample_id", "tier"], "left").select(
        "sample_id", "tier", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def allele_gene_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functional class and gene of every allele."""
    return report_jobs.annotate_gene_context(spark, data_dir).select("line_no", "alt_index", "func", "gene")


def hg19_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of a report on the older genome build, with every filter profile that they pass."""
    passed = F.array_compact(F.array(*(F.when(best_condition(profile), F.lit(name))
                                       for name, profile in HG19_PROFILES.items())))
    return table(spark, data_dir, "report_hg19").select(
        "row_no", F.explode(passed).alias("profile"), "chrom", "start", "end", "ref", "obs", "gene")


def read_variant_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the annotator's input list; lines that do not fit are written beside them."""
    variants, rejected = parse_variant_list(table(spark, data_dir, "variant_list"))
    rejected.write.parquet(fresh_path(spark, "variant_list_rejected"))
    return variants


def homozygosity_runs(spark: SparkSession, data_dir: str, least_lines: int = 25) -> DataFrame:
    """Long stretches without a heterozygous call, per sample and autosome."""
    return relatedness.homozygosity_runs(table(spark, data_dir, "vcf_records"), _samples(spark, data_dir), least_lines)


def sample_kinship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinship of every pair of samples, and whether the pedigree puts them into one family."""
    pairs = relatedness.sample_kinship(table(spark, data_dir, "vcf_records"), _samples(spark, data_dir))
    # One row per person.
    members = table(spark, data_dir, "cohort_samples")
    for side in "ab":
        family = members.select(F.col("sample_id").alias(f"sample_{side}"), F.col("family_id").alias(f"family_{side}"))
        pairs = pairs.join(F.broadcast(family), f"sample_{side}", "left")
    return pairs.select("sample_a", "sample_b", "n_lines", "n_both_het", "n_opposite", "kinship",
                        (F.col("family_a") == F.col("family_b")).alias("same_family"))


def recurrent_candidate_genes(spark: SparkSession, data_dir: str, least_families: int = 2) -> DataFrame:
    """Genes with candidates in children of at least two families."""
    report, samples = report_and_samples(spark, data_dir)
    pedigree = table(spark, data_dir, "cohort_samples")
    families = {row["sample_id"]: row["family_id"] for row in pedigree.select("sample_id", "family_id").collect()}
    return relatedness.recurrent_candidate_genes(report, samples, sequenced_trios(pedigree, samples), families,
                                                 least_families=least_families)


def listed_coding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect, cDNA change and protein change of the input list's alleles in every transcript whose coding bases hold them."""
    variants, _ = parse_variant_list(table(spark, data_dir, "variant_list"))
    alleles = variants.select("line_no", "chrom", "start", "end", "ref", F.col("obs").alias("alt"))
    changes = coding_changes(alleles, table(spark, data_dir, "transcripts")).filter("whole")
    return alleles.join(changes, IDENTITY).select("line_no", "transcript_id", "gene", "effect", "cdna_change", "protein_change")


def annotate_panel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One yes/no column per gene panel for every allele."""
    alleles = vcf_alleles(table(spark, data_dir, "vcf_records"))
    regions = dbs.read_regions(table(spark, data_dir, "region_tracks"))
    flagged = annotate.annotate_panel_flags(alleles, regions, annotate.GENE_PANELS)
    return flagged.select("line_no", "alt_index", *(F.col(panel).isNotNull().alias(panel) for panel in annotate.GENE_PANELS))


# ------------------------------------------------- plain-SQL statements of the results
# Each statement restates a job's default result over the tables registered
# as views under their names; tests compare the two.

_HEADER = "h AS (SELECT string_split(text, chr(9)) AS f FROM vcf_header WHERE text LIKE '#CHROM%')"
_GROUP = ("s AS (SELECT DISTINCT sample_id, role, list_position(h.f, sample_id) - 9 AS p FROM cohort_samples, h "
          "WHERE family_id = 'CC1' AND role IN ('case', 'control') AND list_position(h.f, sample_id) IS NOT NULL)")
_PARENT = "len(list_filter({a}, lambda x: x = {c})) > 0"


def _from_parents(one: str, other: str) -> str:
    return f"({_PARENT.format(a='f', c=one)} AND {_PARENT.format(a='m', c=other)})"


CHECK_PEDIGREES_SQL = (
    f"WITH {_HEADER}, t AS (SELECT DISTINCT sample_id, father_id, mother_id, list_position(h.f, sample_id) - 9 AS ci, "
    "list_position(h.f, father_id) - 9 AS fi, list_position(h.f, mother_id) - 9 AS mi FROM cohort_samples, h), "
    "k AS (SELECT * FROM t WHERE ci IS NOT NULL AND fi IS NOT NULL AND mi IS NOT NULL), "
    f"g AS (SELECT k.sample_id, {q.alleles('r.calls[k.ci]')} AS c, {q.alleles('r.calls[k.fi]')} AS f, "
    f"{q.alleles('r.calls[k.mi]')} AS m FROM vcf_records r, k "
    f"WHERE TRY_CAST({q.canon_chrom('r.chrom')} AS INTEGER) BETWEEN 1 AND 22), "
    "n AS (SELECT sample_id, count(*) AS n_tested, count(*) FILTER (WHERE NOT "
    f"({_from_parents('c[1]', 'c[2]')} OR {_from_parents('c[2]', 'c[1]')})) AS n_errors FROM g "
    "WHERE len(c) = 2 AND len(f) = 2 AND len(m) = 2 AND NOT list_contains(c, '.') AND NOT list_contains(f, '.') "
    "AND NOT list_contains(m, '.') GROUP BY sample_id) "
    "SELECT k.sample_id, father_id, mother_id, coalesce(n_tested, 0) AS n_tested, coalesce(n_errors, 0) AS n_errors, "
    "n_errors / n_tested AS error_rate FROM k LEFT JOIN n USING (sample_id)")


def _ways(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - {k} + 1))"


GENE_BURDEN_SQL = (
    f"WITH {_HEADER}, {_GROUP}, z AS (SELECT count(*) FILTER (WHERE role = 'case') AS a, "
    "count(*) FILTER (WHERE role = 'control') AS b FROM s), "
    "c AS (SELECT r.gene, count(DISTINCT s.sample_id) FILTER (WHERE s.role = 'case') AS n_cases, "
    "count(DISTINCT s.sample_id) FILTER (WHERE s.role = 'control') AS n_controls FROM variant_report r, s "
    f"WHERE {q.best_hg38()} AND r.gene <> '.' AND {q.carrier('r.calls[s.p]', 'r.alt_index')} GROUP BY r.gene), "
    "i AS (SELECT *, n_cases + n_controls AS k, unnest(range(n_cases, least(a, n_cases + n_controls) + 1)) AS x FROM c, z) "
    f"SELECT gene, n_cases, n_controls, sum(exp({_ways('a', 'x')} + {_ways('b', '(k - x)')} - {_ways('(a + b)', 'k')})) "
    "AS p_value FROM i GROUP BY gene, n_cases, n_controls")
RECLASSIFIED_CARRIERS_SQL = (
    f"WITH {_HEADER}, {q.vcf_alleles_cte('calls')}, x AS (SELECT line_no, release, chrom AS c0, pos, ref AS r0, info, "
    f"unnest(string_split(alt, ',')) AS a FROM clinvar_records), d AS (SELECT line_no, release, {q.canon_chrom('c0')} AS chrom, "
    f"{q.normalized('pos', 'r0', 'a')}, CASE WHEN regexp_matches(info, '(^|;)CLNSIG=') THEN "
    "regexp_extract(info, '(^|;)CLNSIG=([^;]*)', 2) END AS sig, release = (SELECT max(release) FROM clinvar_records) AS latest FROM x), "
    "w AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY chrom, start, \"end\", ref, alt, latest "
    "ORDER BY release DESC, line_no DESC) = 1), "
    "j AS (SELECT n.chrom, n.start, n.\"end\", n.ref, n.alt, o.sig AS old_clnsig, n.sig AS new_clnsig "
    "FROM (SELECT * FROM w WHERE latest) n LEFT JOIN (SELECT * FROM w WHERE NOT latest) o "
    f"USING (chrom, start, \"end\", ref, alt) WHERE {q.pathogenic('n.sig')} AND NOT {q.pathogenic('o.sig')}), "
    "s AS (SELECT unnest(h.f[10:]) AS sample_id, generate_subscripts(h.f[10:], 1) AS p FROM h) "
    "SELECT DISTINCT s.sample_id, j.* FROM alleles a JOIN j USING (chrom, start, \"end\", ref, alt), s "
    f"WHERE {q.carrier('a.calls[s.p]', 'a.alt_index')}")
_HG19_ALL = (("esp6500siv2_all", 0.005), ("g1000_2014oct_all", 0.005), ("uk10k_af_all", 0.005))
_HG19_EXAC = ("exac_r01_filtered", "exac03", "gnomad211_exome", "gnomad211_genome")
_NO_WORD = ("NOT coalesce(regexp_matches(func, '(^|[^A-Za-z0-9_])(" + "|".join(q.DENY_SQL.strip("()").replace("'", "").split(", "))
            + ")($|[^A-Za-z0-9_])'), false)")
_HG19_ROWS = ("SELECT row_no, '{}' AS profile, chrom, start, \"end\", ref, obs, gene FROM report_hg19 WHERE {}")
HG19_CANDIDATES_SQL = " UNION ALL ".join((
    _HG19_ROWS.format("family", f"{q.passing()} AND {q.rare((*_HG19_ALL, *((c, 0.0001) for c in _HG19_EXAC)))} "
                                f"AND NOT coalesce(func IN {q.DENY_SQL}, false)"),
    _HG19_ROWS.format("twin", "filter = 'PASS' AND "
                      + q.rare((*_HG19_ALL, ("wellderly_af", 0.01), *((c, 0.001) for c in _HG19_EXAC))) + " AND " + _NO_WORD),
    _HG19_ROWS.format("case_control", q.rare((*_HG19_ALL, ("wellderly_af", 0.01), ("exac_r01_filtered", 0.001)))
                      + " AND " + _NO_WORD)))
ANNOTATE_PANEL_COLUMNS_SQL = (
    f"WITH {q.vcf_alleles_cte()}, r AS (SELECT track, {q.canon_chrom()} AS chrom, start + 1 AS start, \"end\" FROM region_tracks "
    "WHERE \"end\" > start), t AS (SELECT a.line_no, a.alt_index, list(DISTINCT r.track) AS tracks FROM alleles a JOIN r "
    "ON r.chrom = a.chrom AND r.start <= a.\"end\" AND a.start <= r.\"end\" GROUP BY ALL) SELECT a.line_no, a.alt_index, "
    + ", ".join(f"coalesce(list_contains(t.tracks, '{panel}'), false) AS {panel}" for panel in annotate.GENE_PANELS)
    + " FROM alleles a LEFT JOIN t USING (line_no, alt_index)")
