"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character. Dynamic programming carries the best score and the number of
pieces that reach it. Of equal scores the longest last piece wins, and
neighbouring unknown characters are one piece, as in the tokenizer.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from varloom.llm.texts import documents, text_function

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# How far an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000


def read_pieces(folder: str | None = None, name: str = VOCABULARY_FILE) -> list[tuple[str, float]]:
    """The file's ordinary pieces with their scores; the folder defaults to the one TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Counts the pieces of the best segmentation of a text.

    The text is first written with the space mark before it and in place of
    every space. Where no piece holds a space mark after another character,
    words are counted apart and remembered; scores that are whole numbers then
    add up exactly as over the whole text.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        crossed = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.words = re.compile(".+" if crossed else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL)
        self.known: dict[str, tuple[float, int]] = {}

    def best(self, text: str) -> tuple[float, int]:
        """Score and number of pieces of the best segmentation."""
        scores = [0.0] + [None] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_end = [False] * (len(text) + 1)
        single = [False] * len(text)
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, match in self.automaton.iter(text):
            matches[last].append(match)
            single[last] |= match[0] == 1
        for last in range(len(text)):
            best = None
            for length, score in sorted(matches[last], reverse=True):
                total = scores[last + 1 - length] + score
                if best is None or total > best:
                    best, start = total, last + 1 - length
            is_unknown = False
            if not single[last] and (best is None or scores[last] + self.unknown > best):
                best, start, is_unknown = scores[last] + self.unknown, last, True
            scores[last + 1] = best
            counts[last + 1] = counts[start] + (not (is_unknown and unknown_end[start]))
            unknown_end[last + 1] = is_unknown
        return scores[-1], counts[-1]

    def count(self, texts: list[str]) -> list[tuple[int, float]]:
        """Per text the number of pieces and the score; the empty text has none."""
        known, counted = self.known, []
        for text in texts:
            if len(known) > REMEMBERED:
                known.clear()
            total, pieces = 0.0, 0
            for word in self.words.findall(SPACE + text.replace(" ", SPACE)) if text else ():
                found = known.get(word)
                if found is None:
                    found = known[word] = self.best(word)
                total += found[0]
                pieces += found[1]
            counted.append((pieces, total))
        return counted


def token_counts(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, score)`` per document; null and empty texts have no tokens and score 0."""
    counts = text_function(lambda: PieceCounter(pieces).count, "n_tokens bigint, score double")
    return docs.select(docs[id_col].alias("doc_id"), counts(text_col).alias("found")).select("doc_id", "found.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token count and score of every whole document."""
    return token_counts(documents(spark, data_dir), read_pieces())
