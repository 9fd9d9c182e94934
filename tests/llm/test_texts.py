import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from varloom.llm import bpe, language_id, quality, token_counts, toxicity
from varloom.llm.decontaminate import Benchmark, WORD, benchmark_passes, contaminated, drop_contaminated, shingle_hashes, similarity
from varloom.llm.sharding import balanced_shards, text_nodes


def test_fragments_encode_as_the_whole_text(odd_docs, no_docs):
    spec = bpe.tokenizer_text()
    tokenizer = Tokenizer.from_str(spec)
    rows = bpe.encode_documents(odd_docs, spec).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(no_docs, spec).count() == 0


def test_fragments_encode_as_random_texts():
    random.seed(2)
    spec = bpe.tokenizer_text()
    tokenizer, encoder = Tokenizer.from_str(spec), bpe.FragmentEncoder(spec)
    pieces = ["don't", "'S", "a", "B9", "\x1c", "\x85", " ", "　", "é", "́", " ", "  ", "\n", "\x00", "ΑΣ", "<|endoftext|>", "漢字", "!?", "ß", "İ", "​"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 12))) for _ in range(3000)]
    for text, (n, ids, decoded) in zip(texts, encoder.encode(texts)):
        true = tokenizer.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(true), " ".join(map(str, true))), repr(text)
        assert decoded == tokenizer.decode(true, skip_special_tokens=False)


def test_plain_words_go_straight_to_the_merges():
    spec = bpe.tokenizer_text()
    tokenizer, encoder = Tokenizer.from_str(spec), bpe.FragmentEncoder(spec)
    random.seed(6)
    plain = ["".join(random.choices(bpe.LETTERS, k=random.randint(1, 12))) + random.choice(["", ",", "...", "?!"]) for _ in range(3000)]
    others = ["it's", "e\u0301t\u00e9", "a1", "(word)", "<|endoftext|>", "\u03a3\u03a3", "..."]
    asked = []

    def encode(texts, **settings):
        asked.extend(texts)
        return tokenizer.encode_batch_fast(texts, **settings)

    encoder.tokenizer = SimpleNamespace(encode_batch_fast=encode, decode_batch=tokenizer.decode_batch)
    for text, (_, ids, decoded) in zip(plain + others, encoder.encode(plain + others)):
        true = tokenizer.encode(text, add_special_tokens=False).ids
        assert (ids, decoded) == (" ".join(map(str, true)), tokenizer.decode(true, skip_special_tokens=False))
    assert sorted(asked) == sorted(others)


def test_words_are_not_plain_to_a_tokenizer_that_joins_marks():
    tokenizer = Tokenizer.from_str(bpe.tokenizer_text())
    assert bpe.letter_forms(tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert bpe.letter_forms(tokenizer) is None


@pytest.mark.parametrize("crossing", [False, True])
def test_piece_counts_match_the_tokenizer(crossing):
    random.seed(4)
    pieces = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -5.0), ("aba", -6.0), ("bb", -3.0), ("▁▁", -6.0)]
    pieces += [("b▁a", -4.0)] * crossing
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    counter = token_counts.PieceCounter(pieces)
    texts = ["".join(random.choices("abc é ", k=random.randint(0, 14))) for _ in range(3000)]
    for text, (n, _) in zip(texts, counter.count(texts)):
        assert n == (len(reference.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), repr(text)


def test_piece_counts_of_odd_rows(odd_docs, no_docs):
    pieces = token_counts.read_pieces()
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(odd_docs, pieces).collect()}
    assert found[0] == found[1] == 0 and found[4] == found[5] and found[8] >= 10_000
    assert token_counts.token_counts(no_docs, pieces).count() == 0


def invented(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_languages_are_told_apart_by_words_and_letters(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = [(lang, invented(rng, letters, 60)) for lang, letters in (("xa", "abcde"), ("xb", "cdefg")) for _ in range(40)]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "abc"), ("xa", None)], "lang string, text string"))
    new = [invented(rng, "abcde", 30) for _ in range(50)] + [invented(rng, "cdefg", 30) for _ in range(50)]
    assert [lang for lang, _ in model.classify(new)] == ["xa"] * 50 + ["xb"] * 50
    found = {r.doc_id: r.found for r in odd_docs.select("doc_id", language_id.language(model).alias("found")).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= f.score <= 1 for f in found.values())
    empty = language_id.fit(no_docs)
    assert empty.classify(["abc"]) == [("und", 0.0)]


def test_toxicity_learns_words_but_not_groups(spark, odd_docs, no_docs):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        # Made-up texts in which one group is named more often beside an insult.
        words = invented(rng, "klmnop", 20).split() + ["insultish"] * toxic + ["muslims"] * (rng.random() < (0.6 if toxic else 0.1))
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    free = toxicity.fit(docs, docs.select("doc_id", "toxic"), invariance=0.0)
    fair = toxicity.fit(docs, docs.select("doc_id", "toxic"))

    def gap(model):
        a, b = model.score(["klm muslims nop", "klm christians nop"])
        return abs(a - b)
    assert gap(fair) < gap(free) / 2
    low, high = fair.score(["klm nop pon", "klm insultish pon"])
    assert low < 0.5 < high
    assert all(0 <= r.s <= 1 for r in odd_docs.select(toxicity.toxicity(fair).alias("s")).collect())
    assert toxicity.fit(docs, docs.select("doc_id", "toxic").where("false")).score(["x"]) == [0.5]


def test_label_model_finds_the_reliable_rules():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.7
    right = np.array([0.95, 0.9, 0.85, 0.6])
    cast = np.where(rng.random((20_000, 4)) < right, truth[:, None] * 2 - 1, 1 - truth[:, None] * 2)
    cast[rng.random(cast.shape) < 0.2] = 0
    good = quality.label_model(dict(Counter(map(tuple, cast.tolist()))))
    guessed = np.array([good[tuple(row)] > 0.5 for row in cast.tolist()])
    assert (guessed == truth).mean() > 0.93


def test_quality_of_odd_rows(odd_docs, no_docs):
    weights = quality.fit(odd_docs)
    assert all(0 <= r.s <= 1 for r in odd_docs.select(quality.quality(weights).alias("s")).collect())
    assert no_docs.select(quality.quality(quality.fit(no_docs)).alias("s")).count() == 0


def test_benchmark_windows_match_brute_force():
    rng = random.Random(9)
    items = [(i, invented(rng, "abcdefgh", n)) for i, n in enumerate([3, 5, 8, 20, 30, 45, 30])]
    part = Benchmark([*items, (90, None), (91, " ")])
    for _ in range(150):
        words = []
        for _ in range(3):
            words += invented(rng, "abcdefgh", rng.randint(0, 40)).split()
            passage = rng.choice(items)[1].split()
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            words += passage
        expected = {}
        for item, text in items:
            size = len(text.split())
            counts = Counter(shingle_hashes(text.split()).tolist())
            expected[item] = max(similarity(counts, Counter(shingle_hashes(words[i:i + size]).tolist())) for i in range(len(words) - size + 1)) if len(words) >= size else 0
        assert {i: s for i, _, s in part.find(" ".join(words))} == {i: s for i, s in expected.items() if s >= 0.8}


def test_benchmark_in_several_passes_over_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "Three, four five six"), (2, "two three four five six"), (3, None)], "item_id bigint, text string")
    assert len(benchmark_passes(items, 20)) > 1
    assert WORD.findall("a b")
    found = {(r.doc_id, r.item_id) for r in contaminated(odd_docs, items).collect()}
    assert found == {(d, i) for d in (4, 5, 6) for i in (1, 2)}
    assert {r.doc_id for r in drop_contaminated(odd_docs, items).collect()} == {0, 1, 2, 3, 7, 8, 9, 10}
    assert contaminated(no_docs, items).count() == contaminated(odd_docs, items.where("false")).count() == 0


def test_shards_are_even_and_keep_groups(spark, odd_docs, no_docs):
    rows = [(i, f"text {i if i % 5 else i // 200 if i < 1500 else 'hot'}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = balanced_shards(text_nodes(docs)).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == 3000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    spread = {}
    for r in found:
        spread.setdefault(rows[r.doc_id][1], set()).add(r.shard)
    assert sum(len(s) > 1 for s in spread.values()) <= 2
    odd = balanced_shards(text_nodes(odd_docs)).collect()
    assert len(odd) == odd_docs.count() and balanced_shards(text_nodes(no_docs)).count() == 0
