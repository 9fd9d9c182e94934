"""Benchmark passages in training documents, found by SimHash of item-sized windows.

Every benchmark item is compared with the document windows of its own length
in words. Windows without enough of the benchmark's shingles to reach the
similarity are passed over, which loses nothing. The others are
fingerprinted, looked up in a multi-index of fingerprint blocks that finds
every item within the radius, and the items found are compared exactly by
their weighted shingles.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.texts import documents, text_function

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts at the least similarity differ in about 10 of 64 bits; 20 is over three standard deviations more.
RADIUS = 20
BLOCK_BITS = 8
# Benchmark text searched for in one pass over the documents, which bounds what is sent to the executors.
PASS_BYTES = 16 << 20

_NEAR_BLOCK = [sum(1 << b for b in bits) for n in range(RADIUS * BLOCK_BITS // 64 + 1)
               for bits in combinations(range(BLOCK_BITS), n)]


def shingle_hashes(words: list[str]) -> np.ndarray:
    """Hashes of the five-word shingles; fewer words are one shingle."""
    joined = list(map(" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))) or [" ".join(words)]
    return np.fromiter((xxhash.xxh64_intdigest(s) for s in joined), np.uint64, len(joined))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each hash."""
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).astype(np.int32) * 2 - 1


def _packed(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def similarity(a: Counter, b: Counter) -> float:
    """Shared over joint shingle counts."""
    shared = sum(min(n, b[s]) for s, n in a.items())
    return shared / (a.total() + b.total() - shared)


class Benchmark:
    """Items by their length in words, with their fingerprints in a multi-index."""

    def __init__(self, items: list[tuple[int, str]]):
        self.counts: dict[int, Counter] = {}
        self.prints: dict[int, int] = {}
        self.index: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        vocabulary: set[str] = set()
        shingles: set[int] = set()
        self.ids: list[int] = []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if not words:
                continue
            at = len(self.ids)
            self.ids.append(item_id)
            vocabulary.update(words)
            hashes = shingle_hashes(words)
            shingles.update(hashes.tolist())
            self.counts[at] = Counter(hashes.tolist())
            self.prints[at] = int(_packed(_bits(hashes).sum(0, keepdims=True))[0])
            for block in range(64 // BLOCK_BITS):
                value = self.prints[at] >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1
                for flip in _NEAR_BLOCK:
                    self.index[len(words)][block, value ^ flip].append(at)
        self.vocabulary = frozenset(vocabulary)
        self.shingles = frozenset(shingles)

    def _within(self, size: int, fingerprint: int) -> list[int]:
        """The items of ``size`` words within the radius of a fingerprint."""
        index = self.index[size]
        near = {item for block in range(64 // BLOCK_BITS)
                for item in index.get((block, fingerprint >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1), ())}
        return [item for item in near if (fingerprint ^ self.prints[item]).bit_count() <= RADIUS]

    def find(self, text: str) -> list[tuple[int, int, float]]:
        """``(item id, first word, similarity)`` of the best window of every item in the text."""
        words = WORD.findall(text.lower())
        known = np.fromiter(map(self.vocabulary.__contains__, words), np.int32, len(words))
        sums = np.concatenate(([0], np.cumsum(known)))
        best: dict[int, tuple[float, int]] = {}
        short = [size for size in self.index if size < SHINGLE_WORDS]
        if short:
            self._short(words, short, best)
        # Shingles are hashed only where all words occur in the benchmark.
        starts = np.flatnonzero(sums[SHINGLE_WORDS:] - sums[:-SHINGLE_WORDS] == SHINGLE_WORDS)
        if len(starts):
            found = [i for i in starts.tolist()
                     if xxhash.xxh64_intdigest(" ".join(words[i:i + SHINGLE_WORDS])) in self.shingles]
            if found:
                self._long(words, np.array(found), best)
        return [(self.ids[item], start, score) for item, (score, start) in sorted(best.items())]

    def _short(self, words, sizes, best):
        for size in sizes:
            for start in range(len(words) - size + 1):
                hashes = shingle_hashes(words[start:start + size])
                if int(hashes[0]) in self.shingles:
                    for item in self._within(size, int(_packed(_bits(hashes))[0])):
                        if self.counts[item] == Counter(hashes.tolist()):
                            best.setdefault(item, (1.0, start))

    def _long(self, words, found, best):
        hits = np.zeros(len(words) + 1, np.int32)
        hits[found + 1] = 1
        hits = np.cumsum(hits)
        for size in self.index:
            count = size - SHINGLE_WORDS + 1
            if count < 1 or len(words) < size:
                continue
            inside = hits[count:len(words) - SHINGLE_WORDS + 2] - hits[:len(words) - size + 1]
            windows = np.flatnonzero(inside >= SIMILARITY * count)
            # Runs of neighbouring windows share their shingles.
            for run in np.split(windows, np.flatnonzero(np.diff(windows) > 1) + 1) if len(windows) else ():
                first = int(run[0])
                hashes = shingle_hashes(words[first:int(run[-1]) + size])
                sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(_bits(hashes), axis=0)))
                for start, fingerprint in enumerate(_packed(sums[count:] - sums[:-count]).tolist()):
                    for item in self._within(size, fingerprint):
                        score = similarity(self.counts[item], Counter(hashes[start:start + count].tolist()))
                        if score >= SIMILARITY and score > best.get(item, (0.0, 0))[0]:
                            best[item] = (score, first + start)


def benchmark_passes(benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> list[Benchmark]:
    """The benchmark in parts of about ``pass_bytes`` of text; items without words are left out."""
    items = benchmark.select(F.col("item_id"), F.col("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // pass_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [Benchmark([tuple(row) for row in items.where(part == i).collect()]) for i in range(parts)]


def matches(part: Benchmark, text_col: str = "text"):
    """Column of the benchmark items in a text, each with its best window. Null and empty texts have none."""
    return text_function(lambda: lambda texts: [part.find(text) for text in texts],
                         "array<struct<item_id: bigint, first_word: int, similarity: double>>")(text_col)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, first_word, similarity)`` for every benchmark item in a document.

    An item is in a document if a window of its length has five-word shingles
    of similarity 0.8 or more. Rows that repeat an id are each searched, and an
    empty benchmark or table gives no rows.
    """
    found = [docs.select(F.col(id_col).alias("doc_id"), F.explode(matches(part, text_col)).alias("match"))
             .select("doc_id", "match.*") for part in benchmark_passes(benchmark)]
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for part in benchmark_passes(benchmark):
        docs = docs.where(F.size(matches(part, text_col)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
