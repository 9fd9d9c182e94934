"""Report layouts: column groups in output order, selected by name.

The annotator's reports are usually cut by column position; here every group
lists names, so a report missing a source simply has a shorter group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import variant_key

IDENTITY_GROUP = ("chrom", "start", "end", "ref", "obs")
GENE_GROUP = ("func", "gene", "gene_detail", "exonic_func", "aa_change")
TRACK_GROUP = ("conserved", "segdup")
CLINICAL_GROUP = ("avsnp151", "clnalleleid", "clndn", "clndisdb", "clnrevstat", "clnsig")
PANEL_GROUP = ("panels",)
SCORE_GROUP = ("pli", "ddg2p_category", "ddg2p_disease", "lof_tool", "rvis", "gdi", "oe_mis",
               "oe_lof", "z_mis")
VCF_GROUP = ("vcf_chrom", "vcf_pos", "vcf_id", "vcf_ref", "vcf_alt", "qual", "filter", "info",
             "format", "calls")

# Frequency columns of the hg38 layout, in report order.
HG38_FREQUENCIES = ("esp6500siv2_all", "g1000_2015aug_all", "exac03", "gnomad211_exome",
                    "gnomad312_genome", "gnomad30_genome")
# Frequency columns of the hg19 layout, in report order.
HG19_FREQUENCIES = ("esp6500siv2_all", "exac_all", "g1000_2015aug_all", "uk10k", "cg69",
                    "wellderly", "popfreq_max", "exac03", "gnomad211_exome", "gnomad211_genome")

LAYOUTS = {
    "hg38": (IDENTITY_GROUP, GENE_GROUP, TRACK_GROUP, HG38_FREQUENCIES, CLINICAL_GROUP,
             PANEL_GROUP, SCORE_GROUP),
    "hg19": (IDENTITY_GROUP, GENE_GROUP, TRACK_GROUP, HG19_FREQUENCIES, CLINICAL_GROUP,
             PANEL_GROUP, SCORE_GROUP),
}


def arrange_report(df: DataFrame, layout: str | Sequence[Sequence[str]] = "hg38",
                   key: str = "variant_key") -> DataFrame:
    """Columns ordered by group: identity, gene, frequencies, clinical, panels, scores,
    other columns, VCF fields, then the display key last (added when absent)."""
    groups = LAYOUTS[layout] if isinstance(layout, str) else layout
    present = set(df.columns)
    front = [c for g in groups for c in g if c in present]
    vcf = [c for c in VCF_GROUP if c in present]
    placed = set(front) | set(vcf) | {key}
    other = [c for c in df.columns if c not in placed]
    out = df if key in present else df.withColumn(key, variant_key("chrom", "start", "ref", "obs"))
    return out.select(*front, *other, *vcf, key)


def label_vcf_columns(df: DataFrame, vcf_fields: Sequence[str], positional: Sequence[str],
                      fraction_name: str = "allele_fraction") -> DataFrame:
    """Name the annotator's positional pass-through columns from the VCF header fields.

    ``positional`` are the pass-through columns in order. When there is one
    more of them than header fields plus one, the first is the allele fraction
    and the two after it are the annotator's own copies of the locus, which
    are dropped; when the counts are equal they map one to one.
    """
    positional = list(positional)
    fields = list(vcf_fields)
    rest = [c for c in df.columns if c not in positional]
    if len(positional) == len(fields):
        mapping = list(zip(positional, fields))
        extra = []
    elif len(positional) == len(fields) + 3:
        extra = [F.col(f"`{positional[0]}`").alias(fraction_name)]
        mapping = list(zip(positional[3:], fields))
    else:
        raise ValueError(f"{len(positional)} pass-through columns do not fit {len(fields)} VCF fields")
    return df.select(*[F.col(f"`{c}`") for c in rest], *extra,
                     *[F.col(f"`{p}`").alias(n) for p, n in mapping])
