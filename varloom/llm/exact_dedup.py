"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of new
documents is grouped by digest, anti-joined with the index by sort-merge
(the index side is not shuffled again), and only the digests not seen before
are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.texts import documents, new_folder, saved
from varloom.session import hadoop_path

# Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"


class DigestIndex:
    """Digests of all texts seen so far, stored under ``path``.

    Opening a path that already holds an index continues it, also from another
    session. The number of buckets is stored beside the index
    (``<path>-buckets``) when it is made; asking for another one later is an
    error. The default is the session's number of shuffle partitions, so a
    batch grouped by digest is already laid out as the index is.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        self.buckets = self._stored_buckets(buckets)
        self.table = "digests_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def _stored_buckets(self, wanted: int | None) -> int:
        note = f"{self.path}-buckets"
        files, place = hadoop_path(self.spark, note)
        if not files.exists(place):
            number = wanted or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self.spark.range(number, number + 1, numPartitions=1).write.parquet(note)
            return number
        number = self.spark.read.parquet(note).first()[0]
        if wanted not in (None, number):
            raise ValueError(f"the index {self.path} has {number} buckets, not {wanted}")
        return number

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate ``docs`` against the index and within themselves, and append what is new.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the document
        that stands for the text), ``group_size`` (rows of this batch with the
        text), ``kept`` and ``text_sha256``. Of equal new texts the longest
        original stays, then the smallest id. Null counts as the empty text,
        and an empty batch gives no rows. Rows that repeat an id are each
        reported, and ``kept`` is then true for each of them.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        digests = saved(docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.length(text).alias("length")), "digests")
        # Stored, so that copies are counted where they are before anything is joined.
        groups = saved(digests.groupBy("digest").agg(
            F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id"))["doc_id"].alias("keep_id"),
            F.count(F.lit(1)).alias("group_size")), "digest-groups")
        fresh = groups.join(self.read().hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id").write.format("parquet").mode("append")
            .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)
        # Stored, so that the last join shuffles both sides and a text that
        # very many documents share is split over several tasks.
        known = saved(groups.drop("keep_id").join(self.read().hint("merge"), "digest"), "known")
        return digests.join(known.hint("merge"), "digest").select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, through a new digest index."""
    return DigestIndex(spark, new_folder(spark, "digest-index")).add(documents(spark, data_dir))
