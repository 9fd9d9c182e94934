"""Runnable annotation jobs: VCF alleles joined to hit, clinical, region and score tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.alleles import IDENTITY, canonical_chrom
from varloom.jobs import sql_fragments as q
from varloom.jobs.common import table
from varloom.operators import annotate as ann
from varloom.operators.reshape import vcf_alleles
from varloom.session import fresh_path
from varloom.sinks.tables import ClinvarStore
from varloom.sources import databases as dbs

log = logging.getLogger(__name__)

ALLELE_COLS = ["line_no", "alt_index", *IDENTITY]
# Databases of the hit files, as named on each hit line.
HIT_DATABASES = ("1000g2015aug_all", "avsnp151", "dbscsnv11", "esp6500siv2_all", "exac03",
                 "gnomad211_exome", "gnomad30_genome", "gnomad312_genome", "spliceai_max")


def _alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vcf_alleles(table(spark, data_dir, "vcf_records")).select(*ALLELE_COLS)


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "annotation_hits")


def annotate_exact(spark: SparkSession, data_dir: str, db: str = "gnomad312_genome") -> DataFrame:
    out = ann.annotate_hits(_alleles(spark, data_dir), _hits(spark, data_dir), db, "value")
    return out.select(*ALLELE_COLS, "value")


def annotate_regions(spark: SparkSession, data_dir: str,
                     track: str = "conserved_elements") -> DataFrame:
    regions = dbs.read_regions(table(spark, data_dir, "region_tracks"))
    out = ann.annotate_regions(_alleles(spark, data_dir), regions, track)
    return out.select(*ALLELE_COLS, "names")


def annotate_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = dbs.read_regions(table(spark, data_dir, "region_tracks"))
    out = ann.annotate_panels(_alleles(spark, data_dir), regions)
    return out.select(*ALLELE_COLS, "panels")


def annotate_region_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = table(spark, data_dir, "gene_scores")
    out = ann.annotate_region_scores(_alleles(spark, data_dir), scores,
                                     {"genes": "gene", "pli": "pli"})
    return out.select(*ALLELE_COLS, "genes", "pli")


def combine_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.combine_hits(_alleles(spark, data_dir), _hits(spark, data_dir), HIT_DATABASES)


def merge_annotation_tables(spark: SparkSession, data_dir: str,
                            db: str = "spliceai_max") -> DataFrame:
    """Report rows with one hit database's value joined by identity.

    The matched and unmatched identity counts of both sides are written to a
    fresh folder under the checkpoint folder and logged; the merged rows are
    returned.
    """
    keys = ["chrom", "start", "end", "ref", "obs"]
    report = table(spark, data_dir, "variant_report").select(
        "row_no", canonical_chrom("chrom").alias("chrom"), "start", "end", "ref", "obs")
    last = ann.latest_hit_values(_hits(spark, data_dir), db, db).withColumnRenamed("alt", "obs")
    merged, counts = ann.merge_annotation_tables(report, last, keys, [db])
    counts_path = fresh_path(spark, "merge_counts")
    counts.write.parquet(counts_path)
    for row in spark.read.parquet(counts_path).collect():
        log.info("merge %s: rows=%s keys=%s unmatched=%s", row["side"], row["n_rows"],
                 row["n_keys"], row["n_unmatched"])
    return merged.select("row_no", db)


def upsert_clinvar_releases(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge every dated release, oldest first, into the clinical database stored under ``path``.

    A new database is made where ``path`` holds none or is not given. The
    loop runs over release dates, of which there are a few; the newest
    release of each allele wins.
    """
    records = dbs.build_clinvar_db(table(spark, data_dir, "clinvar_records"))
    store = ClinvarStore(spark, path or fresh_path(spark, "clinvar"))
    releases = sorted(row["release"] for row in records.select("release").distinct().collect())
    for release in releases or [None]:
        current = store.merge(records.filter(F.col("release") == release))
    return current.select(*IDENTITY, "release", "clnsig", "clnrevstat")


# ------------------------------------------------- plain-SQL statements of the results
# Each statement restates a job's default result over the tables registered
# as views under their names; tests compare the two.

_ALLELES = q.vcf_alleles_cte()
_HITS = "hits AS (SELECT * FROM annotation_hits)"
_LAST = ("last AS (SELECT db, chrom, start, \"end\", ref, obs, value "
         "FROM (SELECT *, row_number() OVER (PARTITION BY db, chrom, start, \"end\", ref, obs "
         "ORDER BY line_no DESC) AS rn FROM hits) WHERE rn = 1)")
_ALLELE_COLS = "a.line_no, a.alt_index, a.chrom, a.start, a.\"end\", a.ref, a.alt"
ANNOTATE_EXACT_SQL = (
    f"WITH {_ALLELES}, {_HITS}, {_LAST} SELECT {_ALLELE_COLS}, l.value FROM alleles a LEFT JOIN last l "
    "ON l.db = 'gnomad312_genome' AND l.chrom = a.chrom AND l.start = a.start AND l.\"end\" = a.\"end\" "
    "AND l.ref = a.ref AND l.obs = a.alt")
_REGIONS = (f"regions AS (SELECT track, {q.canon_chrom()} AS chrom, start + 1 AS start, \"end\", "
            "trim(name) AS name FROM region_tracks)")


def _overlap_sql(region_filter: str, value: str, out: str, regions: str = _REGIONS) -> str:
    return (
        f"WITH {_ALLELES}, {regions}, m AS (SELECT a.line_no, a.alt_index, list_sort(list_distinct("
        f"list(r.{value}))) AS v FROM alleles a JOIN regions r ON r.chrom = a.chrom AND "
        "r.start <= greatest(a.start, a.\"end\") AND a.start <= greatest(r.start, r.\"end\") "
        f"WHERE r.start <= r.\"end\" AND {region_filter} GROUP BY 1, 2) SELECT {_ALLELE_COLS}, CASE WHEN len(m.v) > 0 THEN m.v END "
        f"AS {out} FROM alleles a LEFT JOIN m USING (line_no, alt_index)")


ANNOTATE_REGIONS_SQL = _overlap_sql("r.track = 'conserved_elements'", "name", "names")
ANNOTATE_PANELS_SQL = _overlap_sql("r.track NOT IN ('conserved_elements', 'segmental_dups')", "track",
                                   "panels")
_SCORES = (f"regions AS (SELECT {q.canon_chrom()} AS chrom, start, \"end\", gene, pli FROM gene_scores)")
ANNOTATE_REGION_SCORES_SQL = (
    f"WITH {_ALLELES}, {_SCORES}, m AS (SELECT a.line_no, a.alt_index, list_sort(list_distinct(list(r.gene))) "
    "AS genes, list_sort(list_distinct(list(r.pli) FILTER (WHERE r.pli IS NOT NULL AND NOT isnan(r.pli)))) "
    "AS pli FROM alleles a JOIN regions r ON r.chrom = a.chrom AND r.start <= greatest(a.start, a.\"end\") "
    "AND a.start <= greatest(r.start, r.\"end\") GROUP BY 1, 2) "
    f"SELECT {_ALLELE_COLS}, CASE WHEN len(m.genes) > 0 THEN m.genes END AS genes, "
    "CASE WHEN len(m.pli) > 0 THEN m.pli END AS pli FROM alleles a LEFT JOIN m USING (line_no, alt_index)")
COMBINE_HITS_SQL = (
    f"WITH {_ALLELES}, {_HITS}, {_LAST}, ids AS (SELECT DISTINCT chrom, start, \"end\", ref, alt FROM alleles) "
    "SELECT i.chrom, i.start, i.\"end\", i.ref, i.alt, "
    + ", ".join(f"CASE WHEN count(*) FILTER (WHERE l.db = '{d}') = 0 THEN '' ELSE max(l.value) FILTER (WHERE l.db = '{d}') END AS \"{d}\"" for d in HIT_DATABASES)
    + " FROM ids i LEFT JOIN last l ON l.chrom = i.chrom AND l.start = i.start AND l.\"end\" = i.\"end\" "
    "AND l.ref = i.ref AND l.obs = i.alt GROUP BY ALL")
MERGE_ANNOTATION_TABLES_SQL = (
    f"WITH {_HITS}, {_LAST} SELECT r.row_no, l.value AS spliceai_max FROM variant_report r LEFT JOIN last l "
    f"ON l.db = 'spliceai_max' AND l.chrom = {q.canon_chrom('r.chrom')} AND l.start = r.start "
    "AND l.\"end\" = r.\"end\" AND l.ref = r.ref AND l.obs = r.obs")
UPSERT_CLINVAR_RELEASES_SQL = (
    "WITH cx AS (SELECT line_no, release, chrom AS c0, pos, ref AS r0, info, "
    "unnest(string_split(alt, ',')) AS a FROM clinvar_records), "
    f"db AS (SELECT line_no, release, {q.canon_chrom('c0')} AS chrom, {q.normalized('pos', 'r0', 'a')}, "
    "CASE WHEN regexp_matches(info, '(^|;)CLNSIG=') THEN regexp_extract(info, '(^|;)CLNSIG=([^;]*)', 2) END "
    "AS clnsig, CASE WHEN regexp_matches(info, '(^|;)CLNREVSTAT=') THEN "
    "regexp_extract(info, '(^|;)CLNREVSTAT=([^;]*)', 2) END AS clnrevstat FROM cx) "
    "SELECT chrom, start, \"end\", ref, alt, release, clnsig, clnrevstat FROM (SELECT *, row_number() OVER "
    "(PARTITION BY chrom, start, \"end\", ref, alt ORDER BY release DESC, line_no DESC) AS rn FROM db) "
    "WHERE rn = 1")
