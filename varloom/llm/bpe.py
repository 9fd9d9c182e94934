"""BPE encoding and decoding over fragments between forced boundaries.

A byte that never stands next to another byte inside any vocabulary token is
a certain cut: no merge can reach across it. Texts are cut there, every
distinct fragment is encoded once by the tokenizer, and the parts are joined.

Most fragments are a plain word, perhaps with marks after it. These go straight
to the tokenizer's merges: its normalizer and pre-tokenizer, which take most of
the time, are asked once what they make of each letter.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from varloom.llm.texts import TEXTS_AT_ONCE, documents, text_function

TOKENIZER_FILE = "word_bpe_49k.json"
# Fragments a task remembers before it starts afresh.
REMEMBERED = 250_000
ASCII_SPACE = b" \t\n\x0b\f\r"
# No letter here is changed by the ones beside it, neither in lower case nor when characters are composed.
LETTERS = "".join(chr(code) for code in range(256) if re.match("[A-Za-zÀ-ÖØ-öø-ÿ]", chr(code)))
MARKS = ",.;:!?"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{MARKS}]*)")


def inner_pairs(tokenizer_json: str) -> set[tuple[int, int]]:
    """All pairs of neighbouring bytes inside the vocabulary's tokens and added tokens."""
    spec = json.loads(tokenizer_json)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    end = spec["model"].get("end_of_word_suffix") or ""
    tokens = [bytes(byte_of[c] for c in token.removesuffix(end)) for token in spec["model"]["vocab"]]
    tokens += [added["content"].encode() for added in spec["added_tokens"]]
    return {pair for token in tokens for pair in zip(token, token[1:])}


def cutting_spaces(tokenizer_json: str) -> bytes:
    """The ASCII white space whose pairs with any byte never occur inside a token."""
    joined = {byte for pair in inner_pairs(tokenizer_json) for byte in pair}
    return bytes(b for b in ASCII_SPACE if b not in joined)


def letter_forms(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What the merges get for each letter of a plain word; None if this tokenizer treats words or marks in another way."""
    def pieces(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    forms = {ord(letter): "".join(pieces(letter)) for letter in LETTERS}
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    plain = (pieces(LETTERS + MARKS) == [LETTERS.translate(forms), MARKS] and tokenizer.post_processor is None
             and all(set(content) - set(LETTERS + MARKS) for content in added))
    return forms if plain else None


class FragmentEncoder:
    """Encodes texts fragment by fragment; for tokenizers that drop white space between words."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a task for every core, so the tokenizer needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        cuts = cutting_spaces(tokenizer_json)
        if cuts != ASCII_SPACE:
            raise ValueError("the vocabulary joins white space to other characters")
        self.merges = self.tokenizer.model
        self.forms = letter_forms(self.tokenizer)
        # The ids of every fragment met, and what those decode to that does not decode to itself.
        self.known: dict[bytes, bytes] = {}
        self.changed: dict[bytes, bytes] = {}

    def _ids(self, fragments: list[str]) -> list[list[int]]:
        words = [PLAIN_WORD.fullmatch(fragment) if self.forms else None for fragment in fragments]
        others = [fragment for fragment, word in zip(fragments, words) if not word]
        codes = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize, ids = self.merges.tokenize, []
        for word in words:
            if word:
                letters, marks = word.groups()
                tokens = tokenize(letters.translate(self.forms))
                ids.append([token.id for token in (tokens + tokenize(marks) if marks else tokens)])
            else:
                ids.append(next(codes).ids)
        return ids

    def _learn(self, fragments: set[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.changed.clear()
        new = list(fragments.difference(self.known))
        ids = self._ids([fragment.decode() for fragment in new])
        self.known.update(zip(new, (" ".join(map(str, numbers)).encode() for numbers in ids)))
        decoded = map(str.encode, self.tokenizer.decode_batch(ids, skip_special_tokens=False))
        self.changed.update((fragment, text) for fragment, text in zip(new, decoded) if fragment != text)

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text: number of tokens, ids joined by spaces, and the decoded text."""
        cut = [text.encode().split() for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        coded = []
        for fragments in cut:
            # A fragment of characters that the tokenizer drops has no ids.
            ids = b" ".join(filter(None, map(self.known.__getitem__, fragments))).decode()
            decoded = b" ".join(filter(None, map(self.changed.get, fragments, fragments))).decode()
            coded.append((ids.count(" ") + 1 if ids else 0, ids, decoded))
        return coded


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's JSON; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(tokenizer_json: str, text_col: str = "text"):
    """Column of ``struct<n_tokens, ids, decoded>``; ids are decimal and joined by spaces. Null is the empty text."""
    return text_function(lambda: FragmentEncoder(tokenizer_json).encode,
                         "n_tokens bigint, ids string, decoded string", TEXTS_AT_ONCE)(text_col)


def encode_documents(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` added, replacing columns of those names."""
    code = "_code_of_" + "_".join(docs.columns)
    with_code = docs.withColumn(code, encoded(tokenizer_json, text_col))
    ids = F.when(F.col(code)["n_tokens"] > 0, F.split(F.col(code)["ids"], " ").cast("array<int>")).otherwise(
        F.array().cast("array<int>"))
    return with_code.withColumns({"token_ids": ids, "decoded": F.col(code)["decoded"]}).drop(code)


def _digests(tokenizer_json: str):
    def start():
        encoder = FragmentEncoder(tokenizer_json)

        def work(texts: list[str]) -> list[tuple]:
            return [(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                    for n, ids, decoded in encoder.encode(texts)]
        return work
    return start


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    digests = text_function(_digests(tokenizer_text()), "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return documents(spark, data_dir).select("doc_id", digests("text").alias("code")).select("doc_id", "code.*")
