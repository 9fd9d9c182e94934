"""Licences in texts: places that name one, and stretches that quote its notice.

All names and notices go, word by word, into one generalised suffix automaton.
A text is streamed through it: after every word the automaton knows the
longest run of words ending there that also stands in some notice (the matching
statistics). Names are read off directly. Runs of several words that follow one
another in a notice as they do in the text are chained into one span, so that a
notice is still found after rewording, line breaks or comment marks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.texts import documents, text_function

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard notices that projects put into their files.
NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this
        license, visit http://creativecommons.org/licenses/by/4.0/""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

# Words that a run must have to count towards a notice.
LEAST_RUN = 4
# Words of the text that may stand between two runs of one notice.
MOST_BETWEEN = 30
# Share of a notice's words that a span must cover.
LEAST_SHARE = 0.6

# Bytes of a text cut into words at a time.
PIECE_BYTES = 1 << 20
# ASCII letters in lower case, digits and everything outside ASCII make up words; the rest parts them.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists for one piece of the text at a time."""
    letters = text.encode().translate(WORD_BYTES)
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + PIECE_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def _all_words(text: str) -> list[bytes]:
    return [word for piece in words(text) for word in piece]


class SuffixAutomaton:
    """All runs of words inside several word sequences.

    A state stands for runs that end at the same places. ``length`` is its
    longest run, ``link`` the state of the longest shorter ending, and
    ``places`` lists ``(sequence, index of the run's last word)``.
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.places[last].append((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.places.append([])
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            return self._ending(last, known, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._ending(last, self.steps[last][word], word)
        return new

    def _ending(self, before: int, state: int, word: bytes) -> int:
        """The state whose longest run is that of ``before`` and ``word``, split off from ``state`` if need be."""
        if self.length[state] == self.length[before] + 1:
            return state
        part = self._state(self.length[before] + 1, dict(self.steps[state]), self.link[state])
        self.link[state] = part
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = part
            before = self.link[before]
        return part


class LicenseScanner:
    """Finds names and notices in texts, reading each text once from start to end."""

    def __init__(self, names: dict[str, str], notices: dict[str, str]):
        called = [_all_words(name) for name in names]
        quoted = [_all_words(notice) for notice in notices.values()]
        self.labels = [*names.values(), *notices]
        self.sizes = [len(sequence) for sequence in called + quoted]
        self.first_notice = len(called)
        self.runs = SuffixAutomaton(called + quoted)
        self.named: list[list[int]] = [[] for _ in self.runs.link]
        for number, name in enumerate(called):
            state = 0
            for word in name:
                state = self.runs.steps[state][word]
            self.named[state].append(number)
        for state in sorted(range(1, len(self.named)), key=self.runs.length.__getitem__):
            self.named[state] = self.named[self.runs.link[state]] + self.named[state]

    def scan(self, text: str) -> tuple[int, list[tuple[str, bool, int, int, float]]]:
        """Number of words, and ``(label, named, first word, last word, share of the notice)`` of every find."""
        steps, link, lengths, named = self.runs.steps, self.runs.link, self.runs.length, self.named
        found, open_spans = [], []
        state = length = at = 0
        for piece in words(text):
            for at, word in enumerate(piece, at):
                if word in steps[state]:
                    state = steps[state][word]
                    length += 1
                elif state:
                    if length >= LEAST_RUN:
                        open_spans = self._chain(open_spans, found, state, length, at)
                    while state and word not in steps[state]:
                        state = link[state]
                    length = lengths[state]
                    if word in steps[state]:
                        state = steps[state][word]
                        length += 1
                if named[state]:
                    found += [(self.labels[name], True, at + 1 - self.sizes[name], at, 1.0)
                              for name in named[state] if self.sizes[name] <= length]
            at += bool(piece)
        if length >= LEAST_RUN:
            open_spans = self._chain(open_spans, found, state, length, at)
        self._close(open_spans, found)
        return at, found

    def _chain(self, spans: list[list[int]], found: list, state: int, length: int, end: int) -> list[list[int]]:
        """Let the run of ``length`` words before word ``end`` lengthen one open span of each notice, or open one.

        A span is ``[notice, first word, last word, last word in the notice, words covered]``.
        """
        start = end - length
        self._close([span for span in spans if start - span[2] > MOST_BETWEEN], found)
        spans = [span for span in spans if start - span[2] <= MOST_BETWEEN]
        best: dict[int, tuple[int, list[int] | None, int]] = {}
        for notice, last in self.runs.places[state]:
            if notice < self.first_notice:
                continue
            best.setdefault(notice, (length, None, last))
            for span in spans:
                if span[0] == notice:
                    # Words that the span already holds, here or in the notice, do not count again.
                    new = length - max(span[2] + 1 - start, span[3] + length - last, 0)
                    if new > 0 and span[4] + new > best[notice][0]:
                        best[notice] = span[4] + new, span, last
        for notice, (covered, span, last) in best.items():
            if span:
                span[2:] = end - 1, last, covered
            else:
                spans.append([notice, start, end - 1, last, covered])
        return spans

    def _close(self, spans: list[list[int]], found: list) -> None:
        found += [(self.labels[notice], False, first, last, covered / self.sizes[notice])
                  for notice, first, last, _, covered in spans if covered >= LEAST_SHARE * self.sizes[notice]]


def licenses(text_col: Column | str, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> Column:
    """Column of ``struct<n_words, finds>`` over whole texts; null is the empty text, which has no words and no finds.

    ``names`` maps phrases to labels, ``notices`` labels to texts. A find has a
    ``label``, whether the licence is ``named`` there or its notice quoted, its
    ``first_word`` and ``last_word`` (words count from 0) and the ``share`` of
    the notice's words that it covers. Every place of a name is a find.
    """
    def start():
        scan = LicenseScanner(names, notices).scan
        return lambda texts: [scan(text) for text in texts]

    return text_function(start, "n_words bigint, finds array<struct<label: string, named: boolean, "
                                "first_word: bigint, last_word: bigint, share: double>>")(text_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences that it names (``base_labels``) and those that it names or quotes (``labels``).

    ``n_base``, ``first_word`` and ``last_word`` count and bound the places
    of names. ``score`` is the largest covered share of a notice, 1 for a name.
    """
    scanned = documents(spark, data_dir).select("doc_id", licenses("text").alias("scan")).select("doc_id", "scan.*")
    names = F.filter("finds", lambda find: find["named"])
    starts = F.transform(names, lambda find: find["first_word"])

    def labels(finds: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(finds, lambda find: find["label"]))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda find: find["share"])), F.lit(0.0)).alias("score"))
