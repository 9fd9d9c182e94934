"""Effects of alleles on coding sequences, found by translating them.

A transcript's coding bases are its exon bases within ``cds_start..cds_end``
in strand order, numbered from 1, as far as ``cds_sequence`` has letters for
them. For every transcript the sequence is translated once in each of its
three reading frames. A changed sequence then needs only the codons at the
change translated: what follows is the rest of one of these translations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import EMPTY_ALLELE, IDENTITY, canonical_chrom
from varloom.functions.values import null_if_empty
from varloom.operators.intervals import overlap_pairs

# The standard genetic code: residues of the codons TTT, TTC, TTA, TTG, TCT, ... GGG, bases in the order T, C, A, G.
BASES = "TCAG"
RESIDUES = "FFLLSSSSYYXXCCXWLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
STOP = "X"
# Codons with letters other than the four bases.
UNREADABLE = "?"
UNKNOWN = "unknown"
# Coding effects from most to least severe.
EFFECT_ORDER = ("frameshift insertion", "frameshift deletion", "frameshift substitution",
                "stopgain", "stoploss", "nonframeshift insertion", "nonframeshift deletion",
                "nonframeshift substitution", "nonsynonymous SNV", "synonymous SNV", UNKNOWN)


def translated(sequence: Column, offset: int = 0) -> Column:
    """Residues of the whole codons of ``sequence`` after its first ``offset`` letters."""
    def residue(number: Column) -> Column:
        codon = F.substring(sequence, number * 3 + offset + 1, F.lit(3))
        place = F.conv(F.translate(codon, BASES, "0123"), 4, 10).cast("int")
        return F.when(codon.rlike(f"^[{BASES}]{{3}}$"), F.substring(F.lit(RESIDUES), place + 1, F.lit(1))).otherwise(UNREADABLE)

    codons = F.floor((F.length(sequence) - offset) / 3).cast("int")
    return F.when(codons > 0, F.array_join(F.transform(F.sequence(F.lit(0), codons - 1), residue), "")).otherwise("")


def complement(bases: Column) -> Column:
    """The other strand's letters, in its reading order."""
    return F.reverse(F.translate(bases, "ACGT", "TGCA"))


def coding_transcripts(transcripts: DataFrame) -> DataFrame:
    """Transcripts with a complete coding region and its sequence, and the sequence's three translations."""
    known = transcripts.filter("cds_start is not null and cds_end is not null and cds_sequence <> ''")
    return known.select(
        canonical_chrom("chrom").alias("chrom"), F.greatest("start", "cds_start").alias("start"),
        F.least("end", "cds_end").alias("end"), "transcript_id", "gene", (F.col("strand") == "+").alias("plus"),
        F.size("exons").alias("n_exons"), F.upper("cds_sequence").alias("sequence"),
        F.filter(F.transform("exons", lambda x: F.struct(
            F.greatest(x["start"], F.col("cds_start")).alias("start"), F.least(x["end"], F.col("cds_end")).alias("end"))),
            lambda x: x["start"] <= x["end"]).alias("coding"),
        F.transform("exons", lambda x: x["start"]).alias("exon_starts"),
        *(translated(F.upper("cds_sequence"), frame).alias(f"frame{frame}") for frame in range(3)))


def _bases_before(position: Column) -> Column:
    """How many coding bases of ``r_coding`` lie before ``position`` on the chromosome."""
    zero = F.lit(0).cast("long")
    return F.aggregate("r_coding", zero, lambda n, x: n + F.greatest(zero, F.least(x["end"] + 1, position) - x["start"]))


def _through_stop(residues: Column) -> Column:
    stop = F.instr(residues, STOP)
    return F.when(stop > 0, F.substring(residues, F.lit(1), stop)).otherwise(residues)


def coding_changes(alleles: DataFrame, transcripts: DataFrame, bin_size: int = 10_000,
                   distinct_input: bool = False) -> DataFrame:
    """Per distinct allele and transcript in whose coding bases it lies: effect, cDNA change and protein change.

    ``alleles`` has ``chrom, start, end, ref, alt`` in start/end form. An
    insertion lies in coding bases if both its neighbours do. The effect is
    ``unknown``, without changes, if ``ref`` is not what the sequence says or
    ``alt`` has letters other than A, C, G and T. Letters are read on the
    transcript's strand and nothing is shifted. The protein change names the
    first residue that differs between the two translations, each up to its
    first stop (``X``); ``-`` stands for a residue where one has ended. It is
    null if they are equal.

    A deletion that also takes bases outside the coding region has ``whole``
    false; its effect counts the coding bases alone. Other alleles that lie
    only partly in coding bases have no row.
    """
    keys = alleles.select(*IDENTITY)
    keys = keys if distinct_input else keys.distinct()
    inserts, deletes = F.col("ref") == EMPTY_ALLELE, F.col("alt") == EMPTY_ALLELE
    # An insertion touches the bases on both sides.
    touched = keys.filter("start <= end").withColumns({"last_base": F.col("end"), "end": F.when(inserts, F.col("start") + 1).otherwise(F.col("end"))})
    pairs = overlap_pairs(touched, coding_transcripts(transcripts), bin_size)

    plus, sequence = F.col("r_plus"), F.col("r_sequence")
    bases = F.aggregate("r_coding", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"] + 1)
    before, through = _bases_before(F.col("start")), _bases_before(F.col("end") + 1)
    placed = pairs.withColumns({
        "n_bases": F.col("end") - F.col("start") + 1,
        "first": F.when(plus, before + 1).otherwise(bases - through + 1).cast("int"),
        "last": F.when(plus, through).otherwise(bases - before).cast("int")}).withColumn("end", F.col("last_base"))
    whole = F.col("last") - F.col("first") + 1 == F.col("n_bases")
    placed = (placed.withColumn("whole", whole)
              .filter((F.col("first") <= F.col("last")) & (F.col("last") <= F.length("r_sequence")) & (F.col("whole") | deletes & ~inserts)))

    first, last = F.col("first"), F.col("last")
    old = F.when(inserts, "").otherwise(F.when(plus, F.upper("ref")).otherwise(complement(F.upper("ref"))))
    new = F.when(deletes, "").otherwise(F.when(plus, F.upper("alt")).otherwise(complement(F.upper("alt"))))
    # The letters of the sequence before the change, and before what follows it.
    kept = F.when(inserts, first).otherwise(first - 1)
    skipped = F.when(inserts, first).otherwise(last)
    fits = inserts | ~F.col("whole") | (F.substring(sequence, first, last - first + 1) == F.col("old"))
    letters = placed.withColumns({"old": old, "new": new, "kept": kept, "skipped": skipped}).withColumn(
        "readable", fits & F.col("new").rlike("^[ACGT]*$"))

    # From the first changed codon on: the codons at the change, filled up from what follows, then the rest of a frame.
    codon = F.floor(F.col("kept") / 3).cast("int")
    head = F.concat(F.substring(sequence, codon * 3 + 1, F.col("kept") - codon * 3), "new")
    fill = F.pmod(-F.length("head"), F.lit(3))
    rest = F.col("skipped") + F.col("fill")
    frame = F.when(rest % 3 == 0, F.col("r_frame0")).when(rest % 3 == 1, F.col("r_frame1")).otherwise(F.col("r_frame2"))
    changed = (letters.withColumns({"codon": codon, "head": head}).withColumn("fill", fill)
               .withColumn("middle", F.concat("head", F.substring(sequence, F.col("skipped") + 1, F.col("fill"))))
               .withColumns({
                   "old_residues": _through_stop(F.substring("r_frame0", F.col("codon") + 1, F.length("r_frame0"))),
                   "new_residues": _through_stop(F.concat(translated(F.col("middle")), F.substring(
                       frame, F.floor(rest / 3).cast("int") + 1, F.length(frame))))}))
    stop = F.instr("r_frame0", STOP)
    differs = F.zip_with(F.split("old_residues", ""), F.split("new_residues", ""), lambda a, b: ~a.eqNullSafe(b))
    at = F.when((F.col("old_residues") != F.col("new_residues")) & ((stop == 0) | (stop > F.col("codon"))),
                F.array_position(differs, True))

    single = (F.length("old") == 1) & (F.length("new") == 1)
    removed = F.when(inserts, 0).otherwise(last - first + 1)
    shifts = (F.length("new") - removed) % 3 != 0
    old_residue, new_residue = F.substring("old_residues", 1, 1), F.substring("new_residues", 1, 1)
    kind = F.when(inserts, "insertion").when(deletes, "deletion").otherwise("substitution")
    effect = (F.when(~F.col("readable"), UNKNOWN)
              .when(single & (old_residue == new_residue), "synonymous SNV")
              .when(single & (new_residue == STOP), "stopgain").when(single & (old_residue == STOP), "stoploss")
              .when(single, "nonsynonymous SNV")
              .otherwise(F.concat(F.when(shifts, "frameshift ").otherwise("nonframeshift "), kind)))
    place = F.when(first == last, first.cast("string")).otherwise(F.concat_ws("_", first.cast("string"), last.cast("string")))
    cdna = (F.when(single, F.concat("old", first.cast("string"), "new"))
            .when(inserts, F.concat(place, F.lit("ins"), "new")).when(deletes, F.concat(place, F.lit("del")))
            .otherwise(F.concat(place, F.lit("delins"), "new")))

    def residue(residues: str) -> Column:
        found = F.substring(residues, F.col("at"), F.lit(1))
        return F.when(found == "", "-").otherwise(found)

    protein = F.concat(F.lit("p."), residue("old_residues"), (F.col("codon") + F.col("at")).cast("string"), residue("new_residues"),
                       F.when(shifts, "fs").otherwise(""))
    exons_before = F.size(F.filter("r_exon_starts", lambda start: start <= F.when(plus, F.col("start")).otherwise(F.col("end"))))
    exon = F.when(plus, exons_before).otherwise(F.size("r_exon_starts") - exons_before + 1)
    return changed.withColumn("at", at).select(
        *IDENTITY, F.col("r_transcript_id").alias("transcript_id"), F.col("r_gene").alias("gene"), exon.alias("exon"), "whole",
        effect.alias("effect"), F.when(F.col("readable"), F.concat(F.lit("c."), cdna)).alias("cdna_change"),
        F.when(F.col("readable"), protein).alias("protein_change"))


def coding_effect_by_identity(alleles: DataFrame, transcripts: DataFrame,
                              bin_size: int = 10_000, distinct_input: bool = False) -> DataFrame:
    """Per allele identity the most severe ``exonic_func`` and all changes as ``aa_change``.

    A change reads ``gene:transcript:exon1:c.A5G:p.K2R``, without the parts that it lacks; changes are joined by commas.
    """
    severity = F.array_position(F.array(*map(F.lit, EFFECT_ORDER)), F.col("effect"))
    change = F.concat_ws(":", "gene", "transcript_id", F.concat(F.lit("exon"), F.col("exon").cast("string")), "cdna_change", "protein_change")
    return (coding_changes(alleles, transcripts, bin_size, distinct_input).groupBy(*IDENTITY)
            .agg(F.min_by("effect", severity).alias("exonic_func"),
                 null_if_empty(F.array_join(F.array_sort(F.collect_set(F.when(F.col("cdna_change").isNotNull(), change))), ","))
                 .alias("aa_change")))


def annotate_coding_effect(alleles: DataFrame, transcripts: DataFrame, bin_size: int = 10_000) -> DataFrame:
    """Adds ``exonic_func`` (most severe effect) and ``aa_change`` (all transcripts, comma-joined)."""
    return alleles.join(coding_effect_by_identity(alleles, transcripts, bin_size), IDENTITY, "left")
