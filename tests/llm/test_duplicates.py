import hashlib
import itertools
import random
import re

import pytest
import xxhash

from varloom.llm import line_dedup
from varloom.llm.components import components
from varloom.llm.exact_dedup import DigestIndex
from varloom.llm.line_dedup import (departures, drop_repeated_lines, edit_distance, letter_counts, probes, repeated_lines, segments,
                                    similar_lines)
from varloom.llm.simhash import close_links, drop_near_duplicates, near_duplicates
from varloom.llm.texts import new_folder


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_duplicates_of_odd_rows(spark, odd_docs):
    rows = odd_docs.collect()
    found = DigestIndex(spark, new_folder(spark, "index"), 3).add(odd_docs).collect()
    assert len(found) == len(rows)
    texts = {row.doc_id: row.text or "" for row in rows}
    for row in found:
        same = [r for r in rows if squeezed(r.text) == squeezed(texts[row.doc_id])]
        keep = min(same, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        digest = hashlib.sha256(squeezed(texts[row.doc_id]).encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, len(same), row.doc_id == keep, digest)


def test_digest_index_goes_on_after_being_opened_again(spark, make_docs, no_docs):
    path = new_folder(spark, "index")
    DigestIndex(spark, path, 2).add(make_docs(["a b", "c"]))
    spark.sql(f"DROP TABLE {DigestIndex(spark, path, 2).table}")
    again = DigestIndex(spark, path, 2)
    found = again.add(spark.createDataFrame([(7, "ab"), (8, "d")], "doc_id bigint, text string"))
    assert {(r.doc_id, r.keep_id, r.kept) for r in found.collect()} == {(7, 0, False), (8, 8, True)}
    assert again.read().count() == 3
    assert again.add(no_docs).count() == 0


def test_digest_index_is_opened_under_other_settings(spark):
    path, rows = new_folder(spark, "index"), [(i, f"text {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        DigestIndex(spark, path).add(docs)
        spark.sql(f"DROP TABLE {DigestIndex(spark, path).table}")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = DigestIndex(spark, path)
        assert again.add(docs.withColumn("doc_id", docs.doc_id + 1000)).where("kept").count() == 0
        assert again.read().count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with pytest.raises(ValueError, match="buckets"):
        DigestIndex(spark, path, 5)


def union_find(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = union_find(range(500), links)
    assert all(found.get(n, n) == expected[n] for n in range(500))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rows = odd_docs.collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = union_find(prints, links)
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(rows)
    assert all((r.fp % (1 << 64), r.component_id) == (prints[r.doc_id], expected[r.doc_id]) for r in found)


@pytest.mark.parametrize("size", [40, 300])
def test_close_fingerprints_are_linked_in_small_and_large_blocks(spark, size):
    random.seed(size)
    base = random.getrandbits(64)
    values = {base}
    while len(values) < size:
        near = random.choice(sorted(values)) ^ 1 << random.randrange(20) ^ (random.random() < 0.5) << random.randrange(64)
        values.add(near)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = close_links(spark.createDataFrame([(v,) for v in signed], "fp bigint")).collect()
    expected = union_find(signed, [(a, b) for a in signed for b in signed if (signed[a] ^ signed[b]).bit_count() <= 2])
    assert union_find(signed, [(r.a, r.b) for r in links]) == expected


def test_one_near_duplicate_stays(spark, odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in near_duplicates(odd_docs).collect()})
    assert drop_near_duplicates(no_docs).count() == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(text, edits):
    letters = list(text)
    for _ in range(edits):
        at = random.randrange(len(letters) + 1)
        letters[at:at + random.randint(0, 1)] = random.choice(["", "x", "é", "ab"])[:1]
    return "".join(letters)


def test_edit_distance_and_segment_keys_match_the_full_table():
    random.seed(5)
    for _ in range(4000):
        a = "".join(random.choice("abc") for _ in range(random.randint(1, 30)))
        b = edited(a, random.randint(0, 4))
        true = plain_distance(a, b)
        assert edit_distance(a, b) == min(true, 3)
        if true <= 2 and min(len(a), len(b)) >= 3:
            longer, shorter = sorted((a, b), key=len, reverse=True)
            assert set(probes(longer)) & set(segments(shorter))
            counts = [letter_counts(x).to_bytes(8, "little", signed=True) for x in (a, b)]
            assert sum(abs(x - y) for x, y in zip(*counts)) <= 4


def test_repeated_lines_match_brute_force(spark, make_docs):
    random.seed(8)
    pool = ["".join(random.choice("abcdef ") for _ in range(random.randint(20, 60))).strip() + "." for _ in range(12)]
    texts = ["\n".join(edited(random.choice(pool), random.choice([0, 0, 1, 2, 5])) for _ in range(4)) for _ in range(25)]
    lines = [((d, n), line) for d, text in enumerate(texts) for n, line in enumerate(text.split("\n")) if line.strip()]
    same = lambda a, b: a == b or min(len(a), len(b)) >= 24 and plain_distance(a, b) <= 2
    first = {}
    for at, line in lines:
        first.setdefault(line, at)
    expected = {at for at, line in lines if first[line] < at or any(same(line, other) and place < first[line] for other, place in first.items())}
    assert {(r.doc_id, r.line_no) for r in repeated_lines(make_docs(texts)).collect()} == expected


def test_departures_from_reference_lines_find_all_close_lines():
    texts = ["".join(letters) for length in range(5) for letters in itertools.product("ab", repeat=length)]
    close = [pair for pair in itertools.combinations(texts, 2) if plain_distance(*pair) <= 2]
    for references in itertools.product(texts, repeat=2):
        found = {text: departures(text, *references) for text in texts}
        for a, b in close:
            (start, end), reached = found[a]
            (other_start, other_end), other_reached = found[b]
            if start != other_start and end != other_end:
                assert any(reached[i] & other_reached[j] for i in range(3) for j in range(3 - i))


def test_crowd_of_altered_lines_is_not_compared_pair_by_pair(spark, make_docs, monkeypatch):
    """Made-up copies of one line, most with a word replaced and some with one or two letters changed."""
    random.seed(11)
    words = ["".join(random.choices("abcdefgh", k=5)) for _ in range(30)]
    lines = [" ".join(words)] * 3
    for i in range(400):
        changed = list(words)
        changed[random.randrange(30)] = "".join(random.choices("rstuvwxyz", k=random.randint(4, 7)))
        lines.append(edited(" ".join(changed if i % 4 else words), i % 3 if i % 4 == 0 else 0))
        if i % 10 == 0:
            lines.append(edited(lines[-1], 2))
    different = sorted(set(lines))
    expected = {frozenset(pair) for pair in itertools.combinations(different, 2) if edit_distance(*pair) <= 2}
    compared = []
    rows = line_dedup.text_rows
    monkeypatch.setattr(line_dedup, "CROWD", 8)

    def counted(df, work, returns):
        if work is line_dedup._verify:
            compared.append(df.count())
        return rows(df, work, returns)

    monkeypatch.setattr(line_dedup, "text_rows", counted)
    found = similar_lines(make_docs(lines)).collect()
    names = {xxhash.xxh64_intdigest(line, 42): line for line in different}
    pairs = [frozenset(names[name % (1 << 64)] for name in (row.line, row.other_line)) for row in found]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected
    assert compared[0] < len(different) ** 2 / 20


def test_lines_with_other_letters_are_not_paired(spark, make_docs, monkeypatch):
    """Made-up lines that share two of their three segments, and one copy with two letters changed."""
    random.seed(12)
    shared = "".join(random.choices("abcdefgh", k=40))
    lines = ["".join(random.choices("ijklmnopqrstuvwxyz", k=20)) + shared for _ in range(30)]
    lines.append("A" + lines[0][1:-1] + "B")
    compared = []
    rows = line_dedup.text_rows

    def counted(df, work, returns):
        if work is line_dedup._verify:
            compared.append(df.count())
        return rows(df, work, returns)

    monkeypatch.setattr(line_dedup, "text_rows", counted)
    (pair,) = similar_lines(make_docs(lines)).collect()
    assert {pair.line % (1 << 64), pair.other_line % (1 << 64)} == {xxhash.xxh64_intdigest(line, 42) for line in (lines[0], lines[-1])}
    assert compared[0] < len(lines)


def test_lines_are_dropped_from_odd_documents(odd_docs, no_docs):
    kept = {r.doc_id: r.text for r in drop_repeated_lines(odd_docs).collect()}
    assert set(kept) == {0, 1, 2, 3, 4, 6, 7, 8, 9, 10}
    assert kept[0] is None and kept[1] == "" and kept[10] == "line\n\nother line"
    assert drop_repeated_lines(no_docs).count() == 0


def test_documents_left_with_blank_lines_go_and_long_ones_are_cut_once(spark):
    lines = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(20_000)]
    rows = [(0, "\n".join(lines[::2]), 1), (1, "\n".join(lines), 2), (2, f"{lines[0]}\n\r\n \t\n", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _repeats int")
    kept = {(r.doc_id, r.text, r._repeats) for r in drop_repeated_lines(docs).collect()}
    assert kept == {rows[0], (1, "\n".join(lines[1::2]), 2)}
