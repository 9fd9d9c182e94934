"""Removal of lines that repeat an earlier line, exactly or within two edits.

Similar lines are found by a segment-partition join. A line is cut into three
segments; two edits leave one of them whole in any similar line, near its old
place. Each line therefore looks up its substrings of the right length and
place among the segments of lines as long or up to two characters shorter.
Pairs found that way are verified by a banded bit-parallel edit distance, but
only if few of their letters are odd in number in one line and even in the other.

Many lines may share a segment, such as the altered copies of one notice. They
are not compared with each other but with reference lines, one for the start
and one for the end. Where two lines depart from these at different places, the
places are those of their edits, so both are found under the text that one or
two such edits lead to. Only lines that depart at the same place remain, and get
reference lines of their own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.llm.texts import documents, saved, text_rows
from varloom.plans.sizing import broadcast_if_small

MAX_EDITS = 2
# Shorter lines must be equal: two edits could turn them into any other.
LEAST_CHARACTERS = 24
# Line hashes a task remembers so as to pass a repeated line on once.
REMEMBERED = 1_000_000
# Letters are counted in this many classes to rule out pairs before they are verified.
CLASSES = 8
# Lines that share a segment are compared pair by pair up to this many.
CROWD = 32
# Lines that depart from the reference lines at one place are compared pair by pair if they are more than this share of
# all. Each line goes on in two groups, so smaller shares never add up to more pairs than there were (2 * 0.7 ** 2 < 1).
LARGEST_SHARE = 0.7


def edit_distance(a: str, b: str, most: int = MAX_EDITS) -> int:
    """Insertions, deletions and replacements between two texts, or ``most + 1`` if there are more.

    Only the diagonals within ``most`` of the main one are kept, one bit for
    each, and all of them step on together with every character of ``b``.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(b))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not b:
        return len(a)

    # Bit d of a column stands for its row column - most + d.
    width, last_row = 2 * most + 1, len(a)
    every, lowest = (1 << width) - 1, 1 << width - 1
    down, up = every ^ (1 << most) - 1, 0
    distance = min(most, last_row)
    for column, letter in enumerate(b, 1):
        top = column - most
        equal = 0
        for row in range(max(top, 1), min(top + width, last_row + 1)):
            if a[row - 1] == letter:
                equal |= 1 << row - top
        # Where the table rises or falls by one: along the diagonal, to the right, then downwards in the next band.
        level = ((((equal & down) + down) ^ down) | equal | up) & every
        right_more = up | every ^ (level | down)
        right_less = level & down
        if column + most <= last_row:
            distance += not level & lowest
            if distance > 2 * most:
                return most + 1
        else:
            bit = last_row - top
            distance += (right_more >> bit & 1) - (right_less >> bit & 1)
        down = right_less | every ^ (level >> 1 | right_more) | lowest
        up = level >> 1 & right_more & ~lowest
    return min(distance, most + 1)


def _cuts(length: int) -> list[int]:
    return [length * i // (MAX_EDITS + 1) for i in range(MAX_EDITS + 2)]


@lru_cache(maxsize=10_000)
def _segment_places(length: int) -> list[tuple[int, int, int]]:
    """Start, end and hash seed of the segments of a line of this length."""
    cuts = _cuts(length)
    return [(cuts[i], cuts[i + 1], length * (MAX_EDITS + 1) + i) for i in range(MAX_EDITS + 1)]


@lru_cache(maxsize=10_000)
def _probe_places(line_length: int) -> list[tuple[int, int, int]]:
    """Start, end and hash seed of the substrings to look up for a line of this length.

    If the first i segments took at least i edits and the ones after the
    rest, the shared one has moved by no more than these limits allow.
    """
    places = []
    for shorter in range(MAX_EDITS + 1):
        for i, (start, end, seed) in enumerate(_segment_places(line_length - shorter)):
            size = end - start
            low = max(start - i, start + shorter - (MAX_EDITS - i), 0)
            high = min(start + i, start + shorter + MAX_EDITS - i, line_length - size)
            places += [(at, at + size, seed) for at in range(low, high + 1)]
    return places


def segments(line: str) -> list[int]:
    """Keys of the line's own segments, by the line's length and the segment's place."""
    return [xxhash.xxh64_intdigest(line[start:end], seed) for start, end, seed in _segment_places(len(line))]


def probes(line: str) -> list[int]:
    """Keys under which a line as long or up to two characters shorter lists a segment that this line may share."""
    return [xxhash.xxh64_intdigest(line[start:end], seed) for start, end, seed in _probe_places(len(line))]


def _signed(numbers: list[int]) -> list[int]:
    return np.array(numbers, np.uint64).view(np.int64).tolist()


def letter_counts(line: str) -> int:
    """The line's characters counted in eight classes, modulo 256, one class to a byte."""
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32) % CLASSES
    return int(np.bincount(codes, minlength=CLASSES).astype(np.uint8).view(np.int64)[0])


def _letters_apart(a: str, b: str) -> int:
    """By how many characters two lines' class counts differ; each edit changes at most two."""
    counts = np.array([letter_counts(a), letter_counts(b)]).view(np.uint8).reshape(2, CLASSES)
    return int(np.minimum(counts[0] - counts[1], counts[1] - counts[0]).sum())


def _keyed(keys_of):
    def work(parts):
        seen: set[int] = set()
        for rows in parts:
            keys, names = [], []
            for (text,) in rows:
                for line in (text or "").split("\n"):
                    if len(line) >= LEAST_CHARACTERS:
                        name = xxhash.xxh64_intdigest(line, 42)
                        if name not in seen:
                            seen.add(name)
                            found = keys_of(line)
                            keys += found
                            names += [name] * len(found)
            if len(seen) > REMEMBERED:
                seen.clear()
            yield list(zip(_signed(keys), _signed(names)))
    return work


def _shared_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _start_edits(line: str, reference: str) -> set[str]:
    """The line after one edit where it departs from the reference line: a character less, the reference's instead, or both."""
    at = _shared_start(line, reference)
    letter = reference[at:at + 1]
    return {line[:at] + line[at + 1:], line[:at] + letter + line[at + 1:], line[:at] + letter + line[at:]} - {line}


def _end_edits(line: str, reference: str) -> set[str]:
    return {text[::-1] for text in _start_edits(line[::-1], reference[::-1])}


def departures(line: str, for_start: str, for_end: str) -> tuple[tuple[int, int], list[set[str]]]:
    """How much of its start and end a line shares with two reference lines, and texts none, one and two edits away.

    Two lines within two edits of each other share as much of their starts,
    or of their ends, or a text that takes them two edits at most together.
    """
    first = _start_edits(line, for_start)
    both = set().union(*(_end_edits(text, for_end) for text in first))
    shared = _shared_start(line, for_start), _shared_start(line[::-1], for_end[::-1])
    return shared, [{line}, first | _end_edits(line, for_end), both]


def _depart(parts):
    for rows in parts:
        keys, others = [], []
        for crowd, line, text, size, *references in rows:
            shared, reached = departures(text, *references)
            for edits, texts in enumerate(reached):
                keys += [xxhash.xxh64_intdigest(t, 42) for t in texts]
                others += [(line, edits, None)] * len(texts)
            keys += [xxhash.xxh64_intdigest(f"{crowd} {side} {length}") for side, length in enumerate(shared)]
            others += [(line, None, size)] * len(shared)
        yield [(key, *other) for key, other in zip(_signed(keys), others)]


def _listed(parts):
    for rows in parts:
        yield [row[:3] for row in rows if row[0] in _signed(segments(row[3]))]


def _verify(parts):
    for rows in parts:
        yield [row[:4] for row in rows if _letters_apart(row[4], row[5]) <= 2 * MAX_EDITS and edit_distance(row[4], row[5]) <= MAX_EDITS]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lines that are not blank; ``line`` and ``check`` are hashes that together name the line's text."""
    return (docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "text"))
            .where(F.col("text").rlike(r"\S"))
            .select("doc_id", "line_no", F.xxhash64("text").alias("line"), F.crc32("text").alias("check"), "text"))


def _odd_letters(text: str) -> Column:
    """A bit for each of 64 classes of characters, set if the text holds an odd number of them."""
    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), lambda odd, letter: odd.bitwiseXOR(F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.ascii(letter))))


def _may_be_similar() -> Column:
    """Each edit changes at most two bits."""
    return F.bit_count(F.col("odd").bitwiseXOR(F.col("other_odd"))) <= 2 * MAX_EDITS


def _in_order(pairs: DataFrame) -> DataFrame:
    return pairs.where("line != other").select(F.least("line", "other").alias("line"), F.greatest("line", "other").alias("other"))


def _crowd_pairs(members: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Pairs ``(line, other)`` that may be similar among the lines of each crowd; None if there are no crowds.

    ``members`` holds ``(crowd, line)`` and ``texts`` holds ``(line, text, odd)``.
    """
    pairs = None
    members = members.withColumn("of", F.lit(None).cast("bigint"))
    while not members.isEmpty():
        known = saved(members.join(texts, "line"), "crowd-texts")
        # The middle line in alphabetical order starts as most lines do, for as long as most start alike.
        crowd = Window.partitionBy("crowd")
        middle = F.ceil(F.col("size") / 2)
        crowds = (known.select("crowd", "text", F.count(F.lit(1)).over(crowd).alias("size"),
                               F.row_number().over(crowd.orderBy("text")).alias("by_start"),
                               F.row_number().over(crowd.orderBy(F.reverse("text"))).alias("by_end"))
                  .where((F.col("size") > 1) & ((F.col("by_start") == middle) | (F.col("by_end") == middle)))
                  .groupBy("crowd").agg(F.max("size").alias("size"), F.max(F.when(F.col("by_start") == middle, F.col("text"))).alias("for_start"),
                                        F.max(F.when(F.col("by_end") == middle, F.col("text"))).alias("for_end")))
        known = saved(known.join(broadcast_if_small(saved(crowds, "crowds")), "crowd"), "crowd-lines")
        few = (F.col("size") <= CROWD) | F.coalesce(F.col("size") > LARGEST_SHARE * F.col("of"), F.lit(False))
        alone = known.where(few).select("crowd", "line", "odd")
        found = saved(text_rows(known.where(~few).select("crowd", "line", "text", "size", "for_start", "for_end"), _depart,
                                "key bigint, line bigint, edits int, of bigint"), "departures")
        reached = found.where("edits is not null").select("key", "line", "edits").distinct()
        other = reached.select("key", F.col("line").alias("other"), F.col("edits").alias("other_edits"))
        near = (alone.join(alone.withColumnsRenamed({"line": "other", "odd": "other_odd"}), "crowd")
                .where(F.expr("line < other") & _may_be_similar()).select("line", "other")
                .unionByName(reached.join(other, "key").where(F.expr("line < other") & (F.col("edits") + F.col("other_edits") <= MAX_EDITS))
                             .select("line", "other")))
        near = saved(near.distinct(), "crowd-pairs")
        pairs = near if pairs is None else pairs.unionByName(near)
        members = found.where("edits is null").select(F.col("key").alias("crowd"), "line", "of")
    return pairs


def similar_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Pairs of different lines within two edits, as ``(line, check, other_line, other_check)``, each pair once."""
    texts, schema = docs.select(text_col), "key bigint, line bigint"
    # A line common to many documents arrives once from each task, and is made one before it is joined.
    index = text_rows(texts, _keyed(segments), schema).repartition("key").distinct()
    lookups = text_rows(texts, _keyed(probes), schema).repartition("key").distinct()
    # One line stands for all that list a segment. They look up their own segments too, so whoever does is all of the group.
    index = index.groupBy("key").agg(F.min("line").alias("other"), F.count(F.lit(1)).alias("size"))
    found = saved(lookups.join(index, "key").where("size > 1 or line != other"), "shared-segments")
    wanted = saved(found.select("line").unionByName(found.select(F.col("other").alias("line"))).distinct(), "paired-lines")
    full = saved(_lines(docs.withColumn("_no_id", F.lit(0)), "_no_id", text_col).join(broadcast_if_small(wanted), "line")
                 .groupBy("line", "check").agg(F.min("text").alias("text")).withColumn("odd", _odd_letters("text")), "paired-texts")
    texts = full.select("line", "text", "odd")
    groups = saved(found.where(F.col("size").between(2, CROWD)).select("key", "line").join(texts, "line"), "segment-groups")
    listed = text_rows(groups.select("key", "line", "odd", "text"), _listed, "key bigint, other bigint, other_odd bigint")
    pairs = _in_order(found.where("size = 1")).unionByName(_in_order(groups.join(listed, "key").where(_may_be_similar()))).distinct()
    crowded = _crowd_pairs(found.where(F.col("size") > CROWD).select(F.col("key").alias("crowd"), "line"), texts)
    if crowded is not None:
        pairs = pairs.unionByName(crowded).distinct()
    other = full.select(F.col("line").alias("other"), F.col("check").alias("other_check"), F.col("text").alias("other_text"))
    both = (pairs.join(full.drop("odd"), "line").join(other, "other")
            .select("line", "check", F.col("other").alias("other_line"), "other_check", "text", "other_text"))
    return text_rows(both, _verify, "line bigint, check bigint, other_line bigint, other_check bigint")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, line_no, first_doc, first_line, exact)`` for every line that repeats an earlier one.

    Lines are ordered by document id and place. A line repeats another if it
    is equal to it, or if both have at least 24 characters and one becomes the
    other by at most two edits. Blank lines never repeat. Rows that repeat an
    id are one document.
    """
    lines = saved(_lines(docs, id_col, text_col).drop("text"), "lines")
    firsts = saved(lines.groupBy("line", "check").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n")), "first-lines")
    pairs = saved(similar_lines(docs, text_col), "similar-lines")
    turned = pairs.select(F.col("other_line").alias("line"), F.col("other_check").alias("check"),
                          F.col("line").alias("other_line"), F.col("check").alias("other_check"))
    others = firsts.select(F.col("line").alias("other_line"), F.col("check").alias("other_check"), F.col("first").alias("near"))
    nearest = (pairs.unionByName(turned).join(others, ["other_line", "other_check"])
               .groupBy("line", "check").agg(F.min("near").alias("near")))
    known = saved(firsts.join(nearest, ["line", "check"], "left").where("n > 1 or near < first"), "known-lines")
    at = F.struct("doc_id", "line_no")
    source = F.when(F.col("near") < F.col("first"), F.col("near")).otherwise(F.col("first"))
    return (lines.join(known.hint("merge"), ["line", "check"]).where(source < at)
            .select("doc_id", "line_no", source["doc_id"].alias("first_doc"), source["line_no"].alias("first_line"),
                    (source == F.col("first")).alias("exact")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; documents left without any line go.

    Null, empty and blank texts stay as they are, as do documents without an id.
    """
    mark = "_repeats_of_" + "_".join(docs.columns)
    places = (repeated_lines(docs, id_col, text_col).groupBy(F.col("doc_id").alias(id_col))
              .agg(F.collect_set("line_no").alias(mark)))
    # Cut before the join, so that picking a line does not cut the text again.
    joined = docs.withColumn(text_col, F.split(text_col, "\n")).join(places, id_col, "left")
    numbers = F.sequence(F.lit(0), F.size(text_col) - 1)
    kept = F.transform(F.array_except(numbers, mark), lambda i: F.get(text_col, i))
    text = F.array_join(F.when(F.col(mark).isNull(), F.col(text_col)).otherwise(kept), "\n")
    return (joined.withColumn(text_col, text).where(F.col(mark).isNull() | F.col(text_col).rlike(r"\S"))
            .select(*docs.columns))


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines and the places of those that repeat earlier lines."""
    docs = documents(spark, data_dir)
    repeats = repeated_lines(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("repeated"), F.sum(F.when(F.col("exact"), 0).otherwise(1)).alias("edited"))
    counts = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("lines"))
    return counts.join(repeats, "doc_id", "left").select(
        "doc_id", "lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines"),
        F.coalesce("edited", F.lit(0)).alias("edited_lines"))
