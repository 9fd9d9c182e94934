"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into four blocks of 16 bits. Two that differ in at most
two bits agree on at least two whole blocks, so every close pair meets in a
join on some pair of blocks, where its Hamming distance is checked. A block
pair that very many fingerprints share is not paired up: there each
fingerprint lists itself and its one-bit neighbours, and two of them are
within two bits exactly if their lists meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.llm.components import components
from varloom.llm.texts import documents, saved, text_function

SHINGLE_WORDS = 3
MAX_BITS = 2
# Above this many fingerprints in a block, one-bit neighbours are fewer rows than pairs.
PAIRED_BLOCK = 64
BLOCK_PAIRS = [sum(0xFFFF << 16 * block for block in pair) for pair in combinations(range(4), 2)]


def _fingerprint(text: str, words: int) -> int:
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(words))))) or [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text_col: str = "text", words: int = SHINGLE_WORDS):
    """The SimHash of a text as a bigint column.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    shingles count as often as they occur. Shorter texts are one shingle, and
    null or blank texts have fingerprint zero.
    """
    return text_function(lambda: lambda texts: [_fingerprint(t, words) for t in texts], "bigint")(text_col)


def _bit(position: int) -> int:
    """The bit as a signed 64-bit number."""
    return 1 << position if position < 63 else -(1 << 63)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``prints(fp)`` within two bits of each other.

    Every close pair is linked, directly or through a value within two bits of both.
    """
    fp = F.col("fp")
    keyed = prints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("blocks"), fp.bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, mask in enumerate(BLOCK_PAIRS)))).alias("key")).select("fp", "key.*")
    sizes = keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(keyed.join(sizes, ["blocks", "bits"]), "blocks")

    small = shared.where(F.col("n") <= PAIRED_BLOCK)
    pairs = (small.select("blocks", "bits", fp.alias("a"))
             .join(small.select("blocks", "bits", fp.alias("b")), ["blocks", "bits"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
             .select("a", "b"))

    free = F.element_at(F.array(*(
        F.array(F.lit(0).cast("bigint"), *(F.lit(_bit(i)).cast("bigint") for i in range(64) if not mask >> i & 1))
        for mask in BLOCK_PAIRS)), F.col("blocks") + 1)
    around = (shared.where(F.col("n") > PAIRED_BLOCK)
              .select("blocks", fp, F.explode(free).alias("flip"))
              .select("blocks", "fp", F.expr("fp ^ flip").alias("centre")))
    # At most 33 fingerprints lie one bit around a centre inside a block.
    met = (around.groupBy("blocks", "centre").agg(F.collect_set("fp").alias("near")).where(F.size("near") > 1)
           .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b"))
    return pairs.unionByName(met).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp, component_id)`` per document.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most two bits. Blank texts share fingerprint zero and are
    linked like any other; rows that repeat an id are each reported.
    """
    prints = saved(docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col).alias("fp")), "fingerprints")
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "nodes")
    linked = components(close_links(nodes.select("fp"))).withColumnRenamed("node", "fp")
    roots = nodes.join(linked, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join can split a fingerprint shared by very many documents.
    named = saved(roots.join(firsts, "root").select("fp", "component_id"), "components")
    return prints.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of near duplicates: the one with the smallest id.

    Rows that repeat an id are one document, of which one row stays; rows
    without an id cannot be told apart and all stay.
    """
    copies = (near_duplicates(docs, id_col, text_col).where("doc_id <> component_id")
              .select(F.col("doc_id").alias(id_col)).distinct())
    rest = docs.join(copies, id_col, "left_anti")
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    mark = "_place_of_" + "_".join(docs.columns)
    return rest.withColumn(mark, place).where(F.col(mark).eqNullSafe(1) | F.col(id_col).isNull()).drop(mark)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
