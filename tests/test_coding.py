"""Coding changes against a plain recomputation and cases worked by hand; all transcripts and alleles are made up."""

import random

import pytest
from pyspark.sql import functions as F

from varloom.operators.coding import annotate_coding_effect, coding_changes, translated

TX_SCHEMA = ("transcript_id string, gene string, chrom string, strand string, start long, end long, "
             "cds_start long, cds_end long, exons array<struct<start:long,end:long>>, cds_sequence string")
ALLELE_SCHEMA = "chrom string, start long, end long, ref string, alt string"
OTHER = dict(zip("ACGT", "TGCA"))
CODE = dict(zip((a + b + c for a in "TCAG" for b in "TCAG" for c in "TCAG"),
                "FFLLSSSSYYXXCCXWLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"))


def plain_translation(bases):
    residues = "".join(CODE.get(bases[i:i + 3], "?") for i in range(0, len(bases) - 2, 3))
    return residues[:residues.index("X") + 1] if "X" in residues else residues


def plain_change(allele, transcript):
    """The change worked out base by base; None if the allele does not lie in coding bases."""
    _, start, end, ref, alt = allele
    _, _, _, strand, _, _, cds_start, cds_end, exons, sequence = transcript
    bases = [b for first, last in exons for b in range(first, last + 1) if cds_start <= b <= cds_end]
    number = {b: i for i, (b, _) in enumerate(zip(bases if strand == "+" else bases[::-1], sequence))}
    touched = range(start, start + 2 if ref == "-" else end + 1)
    if not all(b in number for b in touched):
        return None
    first, last = min(number[b] for b in touched), max(number[b] for b in touched)
    read = lambda x: "" if x == "-" else x if strand == "+" else "".join(OTHER.get(c, c) for c in reversed(x))
    old, new = read(ref), read(alt)
    if ref != "-" and sequence[first:last + 1] != old or set(new) - set("ACGT"):
        return "unknown", None, None
    changed = sequence[:first + (ref == "-")] + new + sequence[last + (ref != "-"):]
    before, after = plain_translation(sequence), plain_translation(changed)
    shifts = (len(new) - len(old)) % 3 != 0
    at = next((i for i in range(max(len(before), len(after))) if before[i:i + 1] != after[i:i + 1]), None)
    protein = None if at is None else f"p.{before[at:at + 1] or '-'}{at + 1}{after[at:at + 1] or '-'}{'fs' if shifts else ''}"
    place = f"{first + 1}" if first == last else f"{first + 1}_{last + 1}"
    if len(old) == len(new) == 1:
        codon = first // 3 * 3
        a, b = CODE.get(sequence[codon:codon + 3], "?"), CODE.get(changed[codon:codon + 3], "?")
        effect = "synonymous SNV" if a == b else "stopgain" if b == "X" else "stoploss" if a == "X" else "nonsynonymous SNV"
        return effect, f"c.{old}{first + 1}{new}", protein
    kind, text = (("insertion", f"ins{new}") if ref == "-" else ("deletion", "del") if alt == "-" else ("substitution", f"delins{new}"))
    return f"{'' if shifts else 'non'}frameshift {kind}", f"c.{place}{text}", protein


def made_up_transcript(name, strand, at):
    lengths = [random.randint(3, 30) for _ in range(4)]
    exons, position = [], at
    for length in lengths:
        exons.append((position, position + length - 1))
        position += length + random.randint(1, 12)
    cds_start, cds_end = exons[0][0] + 1, exons[-1][1] - 1
    size = sum(lengths) - 2
    sequence = "".join(random.choice("ACGT") for _ in range(size - random.choice([0, 0, size % 3, 5]) + random.choice([0, 0, 3])))
    return (name, "G" + name, random.choice(["1", "chr1"]), strand, at, exons[-1][1], cds_start, cds_end, exons, sequence)


def test_changes_match_a_plain_recomputation(spark):
    random.seed(4)
    transcripts = [made_up_transcript(f"T{i}", random.choice("+-"), 1000 * i + 100) for i in range(12)]
    alleles = set()
    for _, _, _, strand, start, end, cds_start, cds_end, exons, sequence in transcripts:
        bases = [b for first, last in exons for b in range(first, last + 1) if cds_start <= b <= cds_end]
        letter = dict(zip(bases if strand == "+" else bases[::-1], sequence if strand == "+" else (OTHER[c] for c in sequence)))
        for _ in range(60):
            first = random.randint(start - 1, end)
            size = random.choice([1, 1, 1, 2, 3, 4])
            ref = "".join(letter.get(b, "A") for b in range(first, first + size))
            alt = "".join(random.choice("ACGTACGTACGTN") for _ in range(random.choice([1, 1, 2, 3, 5])))
            ref, alt = random.choice([(ref, alt), (ref[:1], alt[:1]), (ref, "-"), ("-", alt)])
            alleles.add(("1", first, first + len(ref) - 1, ref, alt))
    expected = {(*allele, transcript[0]): change for allele in alleles for transcript in transcripts
                if (change := plain_change(allele, transcript))}
    found = coding_changes(spark.createDataFrame(list(alleles), ALLELE_SCHEMA), spark.createDataFrame(transcripts, TX_SCHEMA)).collect()
    rows = {(r.chrom, r.start, r.end, r.ref, r.alt, r.transcript_id): (r.effect, r.cdna_change, r.protein_change) for r in found if r.whole}
    assert len(rows) == sum(r.whole for r in found)
    assert {key: (rows.get(key), change) for key, change in expected.items() if rows.get(key) != change} == {}
    assert set(rows) == set(expected)


@pytest.fixture(scope="module")
def worked(spark):
    """ATG AAA TTT | GGG TAA over two exons, once on each strand."""
    return spark.createDataFrame([
        ("TP", "GP", "1", "+", 100, 300, 101, 206, [(100, 109), (201, 300)], "ATGAAATTTGGGTAA"),
        ("TM", "GM", "1", "-", 1000, 1300, 1101, 1206, [(1000, 1109), (1201, 1300)], "ATGAAATTTGGGTAA")], TX_SCHEMA)


# Bases 101-109 are c.1-9 and 201-206 c.10-15; on the other strand 1206-1201 are c.1-6 and 1109-1101 c.7-15.
WORKED = [
    (("1", 105, 105, "A", "G"), 1, True, "nonsynonymous SNV", "c.A5G", "p.K2R"),
    (("1", 105, 105, "A", "-"), 1, True, "frameshift deletion", "c.5del", "p.K2Nfs"),
    (("1", 104, 104, "A", "T"), 1, True, "stopgain", "c.A4T", "p.K2X"),
    (("1", 205, 205, "A", "C"), 2, True, "stoploss", "c.A14C", "p.X5S"),
    (("1", 109, 109, "T", "C"), 1, True, "synonymous SNV", "c.T9C", None),
    (("1", 106, 106, "-", "AAA"), 1, True, "nonframeshift insertion", "c.6_7insAAA", "p.F3K"),
    (("1", 105, 105, "C", "G"), 1, True, "unknown", None, None),
    # Two coding bases and three of the intron.
    (("1", 108, 112, "TTGTA", "-"), 1, False, "frameshift deletion", "c.8_9del", "p.F3Wfs"),
    (("1", 1202, 1202, "T", "C"), 1, True, "nonsynonymous SNV", "c.A5G", "p.K2R"),
    (("1", 1203, 1203, "-", "C"), 1, True, "frameshift insertion", "c.3_4insG", "p.K2Efs"),
]


def test_cases_worked_by_hand(spark, worked):
    found = {tuple(row)[:5]: tuple(row)[7:] for row in coding_changes(spark.createDataFrame([c[0] for c in WORKED], ALLELE_SCHEMA), worked).collect()}
    assert found == {case[0]: case[1:] for case in WORKED}


def test_alleles_get_their_most_severe_effect(spark, worked):
    alleles = spark.createDataFrame([WORKED[0][0], WORKED[0][0], ("1", 109, 109, "-", "A"), ("1", 150, 150, "A", "C")], ALLELE_SCHEMA)
    rows = sorted((r.start, r.exonic_func, r.aa_change) for r in annotate_coding_effect(alleles, worked).collect() if r.exonic_func)
    assert rows == [(105, "nonsynonymous SNV", "GP:TP:exon1:c.A5G:p.K2R")] * 2


def test_translation_of_short_and_unreadable_codons(spark):
    texts = ["", "AT", "ATG", "ATGNAATAAG"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(*(translated(F.col("t"), i) for i in range(3))).collect()
    assert [tuple(r) for r in rows] == [("", "", ""), ("", "", ""), ("M", "", ""), ("M?X", "?NK", "?I")]
