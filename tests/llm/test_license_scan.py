import random
import re

from varloom.llm import license_scan
from varloom.llm.license_scan import NAMES, NOTICES, LicenseScanner, SuffixAutomaton, licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def plain_names(text):
    words = plain_words(text)
    return sorted((label, at) for name, label in NAMES.items() for at in range(len(words))
                  if words[at:at + len(name.split())] == name.split())


def test_automaton_knows_every_run_and_its_places():
    random.seed(1)
    sequences = [[random.choice([b"a", b"b", b"c"]) for _ in range(random.randint(1, 25))] for _ in range(6)]
    runs = SuffixAutomaton(sequences)
    for sequence in sequences:
        for first in range(len(sequence)):
            state = 0
            for last in range(first, len(sequence)):
                state = runs.steps[state][sequence[last]]
                run = sequence[first:last + 1]
                places = {(n, at) for n, other in enumerate(sequences) for at in range(len(run) - 1, len(other))
                          if other[at + 1 - len(run):at + 1] == run}
                assert set(runs.places[state]) == places and len(runs.places[state]) == len(places)


def test_names_match_a_plain_search(monkeypatch):
    monkeypatch.setattr(license_scan, "PIECE_BYTES", 50)
    random.seed(2)
    pool = "gnu general public license apache mit cc by CC-BY MIT. ﬁ Kelvin K 4 the\n".split(" ") + ["gnu general public license"]
    scanner = LicenseScanner(NAMES, NOTICES)
    for _ in range(500):
        text = random.choice([" ", "-", "\t"]).join(random.choice(pool) for _ in range(random.randint(0, 60)))
        n_words, finds = scanner.scan(text)
        assert n_words == len(plain_words(text))
        assert sorted((label, first) for label, named, first, _, _ in finds if named) == plain_names(text)


def test_each_notice_is_found_where_it_stands_even_when_reworded():
    random.seed(3)
    scanner = LicenseScanner(NAMES, NOTICES)
    for label, notice in NOTICES.items():
        words = plain_words(notice)
        _, finds = scanner.scan("some words before " + notice + " and after " + notice)
        spans = [find for find in finds if not find[1]]
        assert spans == [(label, False, 3, 2 + len(words), 1.0), (label, False, 5 + len(words), 4 + 2 * len(words), 1.0)]
        changed = [word for at, word in enumerate(words) for word in ([word, "*"] if at % 12 else ["newword", "#"])]
        found = {find[0] for find in scanner.scan(" ".join(changed))[1] if not find[1]}
        assert found == {label}
        shuffled = random.sample(words, len(words))
        assert not [find for find in scanner.scan(" ".join(shuffled))[1] if not find[1]]


def test_odd_documents(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text", licenses("text").alias("scan")).collect()
    assert len(rows) == odd_docs.count()
    assert all(row.scan.n_words == len(plain_words(row.text or "")) and row.scan.finds == [] for row in rows)
    assert no_docs.select(licenses("text")).count() == 0


def test_report_of_documents(spark, tmp_path):
    texts = ["CC BY, then the MIT License; cc-by again", None, NOTICES["bsd"], "Apache License", "none"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: tuple(row)[1:] for row in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    assert found[0] == (9, 3, 0, 6, "cc-by,mit", "cc-by,mit", 1.0)
    assert found[1] == (0, 0, None, None, "", "", 0.0)
    assert found[2][1:] == (0, None, None, "", "bsd", 1.0)
    assert found[3] == (2, 1, 0, 0, "apache", "apache", 1.0)
    assert found[4] == (1, 0, None, None, "", "", 0.0)
