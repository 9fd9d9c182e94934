"""The annotation job: cohort VCF lines to a per-allele annotated report.

All annotation runs on the table of distinct allele identities, which is much
smaller than the per-allele rows with their calls. Exact-key sources join on
the full identity (so successive joins reuse one hash partitioning), region
sources go through the binned overlap join, and the finished annotation is
joined to the allele rows once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import IDENTITY, canonical_chrom, is_skippable_alt, normalized_allele
from varloom.functions.genotypes import row_genotype_alleles
from varloom.functions.values import null_if_empty
from varloom.operators import annotate as ann
from varloom.operators import genes
from varloom.operators.coding import coding_effect_by_identity
from varloom.operators.intervals import overlap_by_locus, overlap_pairs
from varloom.plans.sizing import broadcast_if_small
from varloom.session import reliable_checkpoint
from varloom.plans.layouts import arrange_report
from varloom.sources import databases as dbs

# Report column of each hit database, for the databases whose name is not a valid column.
HIT_COLUMN_NAMES = {"1000g2015aug_all": "g1000_2015aug_all"}
MISSING = "."


@dataclass(frozen=True)
class Protocol:
    """Which sources annotate the alleles, and under which report columns."""

    hit_databases: tuple[str, ...] = ("1000g2015aug_all", "avsnp151", "dbscsnv11",
                                      "esp6500siv2_all", "exac03", "gnomad211_exome",
                                      "gnomad30_genome", "gnomad312_genome", "spliceai_max")
    tracks: dict[str, str] = field(default_factory=lambda: {
        "conserved": "conserved_elements", "segdup": "segmental_dups"})
    panel_column: str = "panels"
    score_columns: dict[str, str] = field(default_factory=lambda: {
        "pli": "pli", "ddg2p_category": "ddg2p_category", "lof_tool": "lof_tool", "rvis": "rvis"})
    splice_distance: int = 2
    flank: int = 1000
    layout: str = "hg38"


HG38_PROTOCOL = Protocol()


def allele_rows(records: DataFrame, n_samples: int) -> DataFrame:
    """One row per concrete ALT of each VCF line, with VCF fields and raw calls kept.

    Lines whose call count differs from ``n_samples`` are left out (see
    :func:`varloom.sources.vcf.parse_records` for the quarantine table).
    """
    ok = records.filter(F.coalesce(F.size("calls") == n_samples, F.lit(False)))
    # The called alleles of all samples, built once per line rather than once
    # per ALT and per use.
    ok = ok.select("*", F.array_remove(row_genotype_alleles("calls"), ".").alias("_called"))
    x = ok.select("*", F.posexplode(F.split("alt", ",", -1)).alias("_i", "_a"))
    x = x.filter(~is_skippable_alt("_a"))
    n = normalized_allele(F.col("pos"), F.col("ref"), F.col("_a"))
    alt_index = (F.col("_i") + 1).cast("int")
    # Names the row by line and allele, however many alleles a line has.
    row_no = F.concat_ws(":", F.col("line_no").cast("string"), alt_index.cast("string"))
    n_called = F.size("_called")
    copies = n_called - F.size(F.array_remove("_called", alt_index.cast("string")))
    return x.select(
        row_no.alias("row_no"), "line_no", alt_index.alias("alt_index"),
        canonical_chrom("chrom").alias("chrom"), n["start"].alias("start"), n["end"].alias("end"),
        n["ref"].alias("ref"), n["alt"].alias("alt"),
        F.when(n_called > 0, copies / n_called).alias("allele_fraction"),
        F.col("chrom").alias("vcf_chrom"), F.col("pos").alias("vcf_pos"), F.col("vid").alias("vcf_id"),
        F.col("ref").alias("vcf_ref"), F.col("alt").alias("vcf_alt"), "qual", "filter", "info",
        "format", "calls")


def _joined_text(c: str, sep: str) -> F.Column:
    return F.coalesce(F.array_join(F.col(c).cast("array<string>"), sep), F.lit(MISSING))


def region_columns(loci: DataFrame, regions: DataFrame, protocol: Protocol) -> DataFrame:
    """Track names and panel labels per locus from one overlap join over all tracks.

    Each output column collects, per locus, the sorted distinct values of the
    pairs that belong to it (``collect_set`` skips the nulls of other tracks).
    """
    pairs = overlap_pairs(loci, ann.with_bases(regions).select("chrom", "start", "end", "track", "name"))
    is_panel = ~F.col("r_track").isin(list(ann.NON_PANEL_TRACKS))
    aggs = [F.array_sort(F.collect_set(F.when(F.col("r_track") == track, F.col("r_name"))))
            .alias(column) for column, track in protocol.tracks.items()]
    aggs.append(F.array_sort(F.collect_set(F.when(is_panel, F.col("r_track"))))
                .alias(protocol.panel_column))
    per = pairs.groupBy("chrom", "start", "end").agg(*aggs)
    cols = [*protocol.tracks, protocol.panel_column]
    return per.select("chrom", "start", "end",
                      *[F.when(F.size(c) > 0, F.col(c)).alias(c) for c in cols])


def annotate_identities(ids: DataFrame, hits: DataFrame, clinvar: DataFrame, regions: DataFrame,
                        scores: DataFrame, transcripts: DataFrame,
                        protocol: Protocol = HG38_PROTOCOL) -> DataFrame:
    """All annotation columns for a table of distinct ``(chrom, start, end, ref, alt)``.

    Every source is matched against ``ids`` (or its distinct loci) on its own,
    and the per-identity and per-locus results are joined to ``ids`` at the
    end, so the plan grows linearly with the number of sources.
    """
    locus = ["chrom", "start", "end"]
    loci = reliable_checkpoint(ids.select(*locus).distinct())
    context = genes.gene_context_by_locus(loci, transcripts, protocol.splice_distance, protocol.flank)
    coding = coding_effect_by_identity(ids, transcripts, distinct_input=True)
    combined = ann.combine_hits(ids, hits, protocol.hit_databases, missing=MISSING,
                                distinct_input=True)
    combined = combined.select(*IDENTITY, *[F.coalesce(null_if_empty(F.col(f"`{d}`")), F.lit(MISSING)).alias(HIT_COLUMN_NAMES.get(d, d))
                                            for d in sorted(protocol.hit_databases)])
    cv = broadcast_if_small(
        clinvar.select(*IDENTITY, "clnalleleid", "clndn", "clndisdb", "clnrevstat", "clnsig"))
    scored = scores.withColumn("chrom", canonical_chrom("chrom"))
    per_score = overlap_by_locus(loci, scored, protocol.score_columns)
    # Locus-keyed sources first, then identity-keyed ones: each group of left
    # joins reuses one hash partitioning of the identities, and the result
    # leaves partitioned by identity, ready for the join to the allele rows.
    out = (ids.join(context, locus, "left")
           .join(region_columns(loci, regions, protocol), locus, "left")
           .join(per_score, locus, "left")
           .join(coding, IDENTITY, "left").join(combined, IDENTITY, "left")
           .join(cv, IDENTITY, "left"))
    text_cols = {**{c: "," for c in protocol.tracks}, protocol.panel_column: ";",
                 **{c: "," for c in protocol.score_columns}}
    filled = ("func", "gene", "gene_detail", "exonic_func", "aa_change",
              "clnalleleid", "clndn", "clndisdb", "clnrevstat", "clnsig")
    # One projection: list columns joined as text, missing labels as '.'.
    return out.select(*[
        _joined_text(c, text_cols[c]).alias(c) if c in text_cols
        else F.coalesce(F.col(c), F.lit(MISSING)).alias(c) if c in filled
        else F.col(c) for c in out.columns])


def annotate_vcf(records: DataFrame, samples: Sequence[str], hits: DataFrame,
                 clinvar_records: DataFrame, regions: DataFrame, scores: DataFrame,
                 transcripts: DataFrame, protocol: Protocol = HG38_PROTOCOL) -> DataFrame:
    """Per-allele report of VCF lines with gene context, frequencies, clinical labels,
    tracks, panels and gene scores, in the protocol's column layout.

    ``regions`` are BED rows as read by :func:`read_regions` (1-based); the
    clinical records are reduced to the newest release of each allele.
    """
    rows = allele_rows(records, len(samples))
    # The distinct identities feed every source; storing them once cuts the
    # lineage so each source scans a small stored table.
    ids = reliable_checkpoint(rows.select(*IDENTITY).distinct())
    clinvar = dbs.latest_release(dbs.build_clinvar_db(clinvar_records))
    annotation = annotate_identities(ids, hits, clinvar, regions, scores, transcripts, protocol)
    report = rows.join(annotation, IDENTITY, "left").withColumnRenamed("alt", "obs")
    return arrange_report(report, protocol.layout)
