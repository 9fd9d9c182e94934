"""Language identification by word frequencies with character n-gram backoff.

A word seen in training scores by its log frequency in each language. An
unseen word scores by its longest known character n-grams: those of four
characters with the word's ends marked, else of three, two, and one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.texts import documents, saved, text_function, text_rows

WORD = re.compile(r"[^\W\d_]+")
LONGEST_NGRAM = 4
# Size of the model over all languages, which bounds what is sent to the executors.
MAX_WORDS = 100_000
MAX_NGRAMS = 100_000
# Distinct entries a task counts before it passes them on.
COUNTED_AT_ONCE = 150_000
# Scores of unseen words that a task remembers before it starts afresh.
REMEMBERED = 100_000
# Fit and confidence: a document's evidence counts as that of so many words at most.
EVIDENCE_WORDS = 50
UNDETERMINED = "und"


def ngrams(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


def _counted(updates):
    """Sums ``(lang, keys and numbers)`` updates per language, passing the sums on whenever they grow large."""
    counts = defaultdict(Counter)
    for lang, entries in updates:
        counts[lang].update(entries)
        if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
            yield [(lang, key, n) for lang, found in counts.items() for key, n in found.items()]
            counts.clear()
    yield [(lang, key, n) for lang, found in counts.items() for key, n in found.items()]


def _count_words(parts):
    return _counted((lang, WORD.findall((text or "").lower())) for rows in parts for lang, text in rows)


def _count_ngrams(parts):
    return _counted((lang, dict.fromkeys((g for size in range(1, LONGEST_NGRAM + 1) for g in ngrams(word, size)), n))
                    for rows in parts for lang, word, n in rows)


def _frequent(counts: DataFrame, key: str, most: int) -> list:
    """Rows of the most frequent keys of each language, at most ``most`` over all languages.

    The count above which a key stays is read off a histogram of rounded log
    counts, so that no task ranks a whole language.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    levels = counts.groupBy("lang", level.alias("level")).agg(F.count(F.lit(1)).alias("keys")).collect()
    langs = sorted({row["lang"] for row in levels})
    least = {}
    for lang in langs:
        room = most // len(langs)
        for row in sorted((r for r in levels if r["lang"] == lang), key=lambda r: -r["level"]):
            room -= row["keys"]
            if room < 0:
                break
            least[lang] = row["level"]
    if not least:
        return []
    bound = F.create_map(*(F.lit(x) for pair in least.items() for x in pair))[F.col("lang")]
    return counts.where(level >= bound).select("lang", key, "n").collect()


class LogTable:
    """Centred log frequencies per language, one row of a matrix for each key."""

    def __init__(self, rows: list, key: str, langs: list[str], totals: dict[str, int]):
        lang_at = {lang: i for i, lang in enumerate(langs)}
        self.at = {name: i for i, name in enumerate(dict.fromkeys(row[key] for row in rows))}
        counts = np.zeros((len(self.at), len(langs)))
        for row in rows:
            counts[self.at[row[key]], lang_at[row["lang"]]] = row["n"]
        logs = np.log((counts + 0.5) / (np.array([totals[lang] for lang in langs]) + 1))
        self.logs = (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32) if langs else counts


class LanguageModel:
    """Log frequencies of words and character n-grams in each language."""

    def __init__(self, langs: list[str], words: LogTable, grams: LogTable):
        self.langs, self.words, self.grams = langs, words, grams
        self.unseen: dict[str, np.ndarray] = {}

    def backoff(self, word: str) -> np.ndarray:
        """Scores of an unseen word: the mean over its known n-grams of the greatest length that has any."""
        for size in range(LONGEST_NGRAM, 0, -1):
            known = [self.grams.at[g] for g in ngrams(word, size) if g in self.grams.at]
            if known:
                return self.grams.logs[known].sum(axis=0) / len(known)
        return np.zeros(len(self.langs), np.float32)

    def _sums(self, words: Counter) -> np.ndarray:
        """The words' scores added up, each as often as it occurs."""
        known, known_times = [], []
        total = np.zeros(len(self.langs))
        for word, times in words.items():
            at = self.words.at.get(word)
            if at is not None:
                known.append(at)
                known_times.append(times)
                continue
            row = self.unseen.get(word)
            if row is None:
                row = self.unseen[word] = self.backoff(word)
            total += times * row
        return total + np.array(known_times, np.float64) @ self.words.logs[known] if known else total

    def classify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its probability for each text; a text without a letter is undetermined at 0."""
        found = []
        if len(self.unseen) > REMEMBERED:
            self.unseen.clear()
        for text in texts:
            words = Counter(WORD.findall(text.lower())) if any(map(str.isalpha, text)) else None
            if not words or not self.langs:
                found.append((UNDETERMINED, 0.0))
                continue
            mean = self._sums(words) / words.total()
            odds = np.exp((mean - mean.max()) * min(words.total(), EVIDENCE_WORDS))
            best = int(odds.argmax())
            found.append((self.langs[best], float(odds[best] / odds.sum())))
        return found


def fit(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
        max_words: int = MAX_WORDS, max_ngrams: int = MAX_NGRAMS) -> LanguageModel:
    """Learn from all labelled texts; rows without a language or text teach nothing.

    Words and n-grams are counted over every row; the model keeps the most
    frequent ones of each language up to its size.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sums = F.sum("n").alias("n")
    words = saved(text_rows(rows, _count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(sums), "words")
    totals = {row["lang"]: row["n"] for row in words.groupBy("lang").agg(sums).collect()}
    langs = sorted(totals)
    grams = saved(text_rows(words, _count_ngrams, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(sums), "ngrams")
    sizes = {row["lang"]: row["n"] for row in grams.groupBy("lang").agg(sums).collect()}
    return LanguageModel(langs, LogTable(_frequent(words, "word", max_words), "word", langs, totals),
                         LogTable(_frequent(grams, "gram", max_ngrams), "gram", langs, sizes))


def language(model: LanguageModel, text_col: str = "text"):
    """Column of ``struct<lang_pred, score>``; score is the language's probability under the model."""
    return text_function(lambda: model.classify, "lang_pred string, score double")(text_col)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training, by a quarter of the checksums of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = documents(spark, data_dir)
    model = fit(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language(model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
