"""Gene-model annotation from a transcript table.

Transcripts carry ``strand``, ``start``/``end``, ``cds_start``/``cds_end``
(null for non-coding) and ``exons`` (array of 1-based closed intervals in
position order).

Functional classes follow a fixed precedence; ties are joined with ``;``:

1. ``exonic`` = ``splicing`` (within ``splice_distance`` of an exon boundary, in the intron)
2. ``ncRNA_exonic``, ``ncRNA_splicing``, ``ncRNA_intronic``
3. ``UTR5`` = ``UTR3``
4. ``intronic``
5. ``upstream`` = ``downstream`` (within ``flank`` of the transcript, by strand)
6. ``intergenic``, with the nearest gene on each side and the distances

Transcript lookups use the binned overlap join, so hot loci and long genes
are spread over tasks. Nearest genes for intergenic alleles come from a table
of gaps between transcripts, built with windows over the (genome-bounded)
transcript table and joined by the same overlap join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.functions.alleles import canonical_chrom
from varloom.operators.intervals import overlap_pairs

# Functional classes in output order within one precedence level.
CLASS_ORDER = ("exonic", "splicing", "ncRNA_exonic", "ncRNA_splicing", "ncRNA_intronic",
               "UTR5", "UTR3", "intronic", "upstream", "downstream")
CLASS_RANK = {"exonic": 1, "splicing": 1, "ncRNA_exonic": 2, "ncRNA_splicing": 2,
              "ncRNA_intronic": 2, "UTR5": 3, "UTR3": 3, "intronic": 4, "upstream": 5,
              "downstream": 5}
INTERGENIC = "intergenic"
NO_GENE = "NONE"

GAP_BIN = 1_000_000


def prepare_transcripts(transcripts: DataFrame) -> DataFrame:
    return transcripts.withColumn("chrom", canonical_chrom("chrom"))


def _order_index(values, col: Column) -> Column:
    expr = F.lit(len(values))
    for i, v in reversed(list(enumerate(values))):
        expr = F.when(col == v, F.lit(i)).otherwise(expr)
    return expr


def transcript_hits(loci: DataFrame, transcripts: DataFrame, splice_distance: int = 2,
                    flank: int = 1000, bin_size: int = 10_000) -> DataFrame:
    """One row per (locus, transcript within ``flank``) with its functional class."""
    tx = prepare_transcripts(transcripts).select(
        "chrom", (F.col("start") - flank).alias("start"), (F.col("end") + flank).alias("end"),
        F.col("start").alias("tx_start"), F.col("end").alias("tx_end"), "transcript_id", "gene",
        "strand", "cds_start", "cds_end", "exons")
    p = overlap_pairs(loci, tx, bin_size)
    s, e = F.col("start"), F.greatest(F.col("start"), F.col("end"))
    txs, txe = F.col("r_tx_start"), F.col("r_tx_end")
    cs, ce = F.col("r_cds_start"), F.col("r_cds_end")
    exons = F.col("r_exons")
    plus = F.col("r_strand") == "+"
    exon_hit = F.exists(exons, lambda x: (x["start"] <= e) & (s <= x["end"]))
    cds_hit = F.exists(exons, lambda x: (F.greatest(x["start"], cs) <= F.least(x["end"], ce))
                       & (F.greatest(x["start"], cs) <= e) & (s <= F.least(x["end"], ce)))
    d = F.lit(splice_distance)
    introns = F.filter(F.zip_with(
        F.slice(exons, 1, F.greatest(F.size(exons) - 1, F.lit(0))), F.slice(exons, 2, F.size(exons)),
        lambda a, b: F.struct((a["end"] + 1).alias("start"), (b["start"] - 1).alias("end"))), lambda x: x["start"] <= x["end"])
    splice_hit = F.exists(introns, lambda x: (s <= F.least(x["start"] + d - 1, x["end"])) & (x["start"] <= e)
                          | (s <= x["end"]) & (F.greatest(x["end"] - d + 1, x["start"]) <= e))
    deep_hit = F.exists(introns, lambda x: F.greatest(s, x["start"] + d) <= F.least(e, x["end"] - d))
    before_cds = F.exists(exons, lambda x: F.greatest(s, x["start"]) <= F.least(e, x["end"], cs - 1))
    after_cds = F.exists(exons, lambda x: F.greatest(s, x["start"], ce + 1) <= F.least(e, x["end"]))
    in_tx = (s <= txe) & (txs <= e)
    # A transcript with only one end of its coding region given counts as one without any.
    coding = cs.isNotNull() & ce.isNotNull()
    upstream = (plus & (e < txs)) | (~plus & (s > txe))
    # An allele of several bases can touch several classes of one transcript.
    touched = {
        "exonic": coding & cds_hit, "splicing": coding & splice_hit,
        "ncRNA_exonic": ~coding & exon_hit, "ncRNA_splicing": ~coding & splice_hit,
        "ncRNA_intronic": ~coding & in_tx & (deep_hit | ~exon_hit & ~splice_hit),
        "UTR5": coding & F.when(plus, before_cds).otherwise(after_cds),
        "UTR3": coding & F.when(plus, after_cds).otherwise(before_cds),
        "intronic": coding & in_tx, "upstream": ~in_tx & upstream, "downstream": ~in_tx & ~upstream}
    classes = F.array_compact(F.array(*(
        F.when(hit, F.struct(F.lit(name).alias("func"), F.lit(CLASS_RANK[name]).alias("rank"))) for name, hit in touched.items())))
    return p.select("chrom", "start", "end", F.col("r_transcript_id").alias("transcript_id"),
                    F.col("r_gene").alias("gene"), F.inline(classes))


def _ending(transcripts: DataFrame) -> DataFrame:
    """Transcripts with the alphabetically first gene of those that end at the same base."""
    ending = F.min("gene").over(Window.partitionBy("chrom", "end"))
    return prepare_transcripts(transcripts).select("chrom", "start", "end", "gene").withColumn("ending", ending)


def transcript_gaps(transcripts: DataFrame) -> DataFrame:
    """Intervals before and between transcripts with the nearest gene on each side.

    Built with windows over the transcript table alone (bounded by the
    genome's annotation, not by the variant data).
    """
    # Of genes that start or end at the same base, the alphabetically first is the neighbour.
    tx = _ending(transcripts).withColumn("starting", F.min("gene").over(Window.partitionBy("chrom", "start")))
    w = Window.partitionBy("chrom").orderBy("start", "end", "gene")
    running = tx.select(
        "chrom", "start", "end", "starting",
        F.max(F.struct("end", F.col("ending").alias("gene"))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_left"),
        F.lead("start").over(w).alias("_next_start"), F.lead("starting").over(w).alias("_next_gene"),
        F.row_number().over(w).alias("_i"))
    inner = running.select(
        "chrom", (F.col("_left.end") + 1).alias("start"),
        (F.col("_next_start") - 1).alias("end"),
        F.col("_left.gene").alias("left_gene"), F.col("_left.end").alias("left_end"),
        F.col("_next_gene").alias("right_gene"),
        F.col("_next_start").alias("right_start"))
    first = running.filter(F.col("_i") == 1).select(
        "chrom", F.lit(1).cast("long").alias("start"), (F.col("start") - 1).alias("end"),
        F.lit(NO_GENE).alias("left_gene"), F.lit(None).cast("long").alias("left_end"),
        F.col("starting").alias("right_gene"), F.col("start").alias("right_start"))
    gaps = inner.unionByName(first)
    return gaps.filter(F.col("start") <= F.col("end"))


def last_genes(transcripts: DataFrame) -> DataFrame:
    """The gene that ends last on each chromosome: the only neighbour of whatever lies beyond it."""
    last = F.max(F.struct("end", F.col("ending").alias("gene")))
    return _ending(transcripts).groupBy("chrom").agg(last.alias("_last"))


def annotate_gene_context(alleles: DataFrame, transcripts: DataFrame, splice_distance: int = 2,
                          flank: int = 1000, bin_size: int = 10_000) -> DataFrame:
    """Adds ``func``, ``gene`` and ``gene_detail`` to each allele.

    Only distinct loci go through the transcript join; the per-locus result is
    joined back. ``gene_detail`` gives ``dist=`` distances for intergenic
    alleles and ``.`` otherwise.
    """
    loci = alleles.select("chrom", "start", "end").distinct()
    context = gene_context_by_locus(loci, transcripts, splice_distance, flank, bin_size)
    return alleles.join(context, ["chrom", "start", "end"], "left")


def gene_context_by_locus(loci: DataFrame, transcripts: DataFrame, splice_distance: int = 2,
                          flank: int = 1000, bin_size: int = 10_000) -> DataFrame:
    """``func``, ``gene`` and ``gene_detail`` for each distinct ``(chrom, start, end)``."""
    hits = transcript_hits(loci, transcripts, splice_distance, flank, bin_size)
    per = hits.groupBy("chrom", "start", "end").agg(
        F.min("rank").alias("_r"), F.collect_list(F.struct("rank", "func", "gene")).alias("_h"))
    top = F.filter("_h", lambda h: h["rank"] == F.col("_r"))
    funcs = F.array_distinct(F.transform(top, lambda h: h["func"]))
    funcs = F.array_sort(funcs, lambda a, b: _order_index(CLASS_ORDER, a) - _order_index(CLASS_ORDER, b))
    genes = F.array_sort(F.array_distinct(F.transform(top, lambda h: h["gene"])))
    genic = per.select("chrom", "start", "end", F.array_join(funcs, ";").alias("func"),
                       F.array_join(genes, ";").alias("gene"), F.lit(".").alias("gene_detail"))
    inter_loci = loci.join(genic.select("chrom", "start", "end"), ["chrom", "start", "end"], "left_anti")
    gaps = transcript_gaps(transcripts)
    gp = overlap_pairs(inter_loci, gaps, GAP_BIN)
    s, e = F.col("start"), F.greatest(F.col("start"), F.col("end"))
    left_d = F.when(F.col("r_left_end").isNotNull(), (s - F.col("r_left_end")).cast("string")).otherwise(F.lit(NO_GENE))
    right_d = F.when(F.col("r_right_start").isNotNull(), (F.col("r_right_start") - e).cast("string")).otherwise(F.lit(NO_GENE))
    near = gp.groupBy("chrom", "start", "end").agg(F.first(F.struct(
        F.concat_ws(";", "r_left_gene", "r_right_gene").alias("gene"),
        F.concat(F.lit("dist="), left_d, F.lit(";dist="), right_d).alias("gene_detail"))).alias("_n"))
    beyond = s > F.col("_last.end")
    # One row per chromosome.
    intergenic = (inter_loci.join(near, ["chrom", "start", "end"], "left")
                  .join(F.broadcast(last_genes(transcripts)), "chrom", "left")
                  .select("chrom", "start", "end", F.lit(INTERGENIC).alias("func"),
                          F.coalesce("_n.gene", F.when(beyond, F.concat("_last.gene", F.lit(f";{NO_GENE}"))),
                                     F.lit(f"{NO_GENE};{NO_GENE}")).alias("gene"),
                          F.coalesce("_n.gene_detail",
                                     F.when(beyond, F.concat(F.lit("dist="), s - F.col("_last.end"), F.lit(f";dist={NO_GENE}"))),
                                     F.lit(f"dist={NO_GENE};dist={NO_GENE}")).alias("gene_detail")))
    return genic.unionByName(intergenic)
