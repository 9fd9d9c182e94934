"""Shards of nearly equal size that keep linked documents together.

Balanced label propagation: documents start on shards at random; in each
round every group of linked documents votes for the shard that holds most of
it, its members ask to move there, and the moves are granted up to each
shard's quota. Documents without links give way first. Row counts of the
shards differ by one at most after every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.llm.texts import documents, saved

SHARDS = 8
MAX_ROUNDS = 4


def _places(wishes: DataFrame) -> DataFrame:
    """Adds ``place``, the row's gapless number within its wished shard, linked documents first, group by group.

    Rows are range-sorted once and numbered from the row counts of the sorted
    parts, so no task holds a whole shard.
    """
    order = ["wish", "free", "link", "doc_id"]
    # The spread column lets rows that repeat an id be divided as well.
    ordered = wishes.repartitionByRange(*order, "size").sortWithinPartitions(*order)
    rows = saved(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    counts = rows.groupBy(part.alias("part"), "wish").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("wish").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "wish", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # One row per sorted part and shard that meets it: as many rows as there are tasks, and a few.
    return (rows.withColumn("part", part).join(F.broadcast(starts), ["part", "wish"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _granted(placed: DataFrame, shards: int) -> DataFrame:
    """Grants wishes up to the quotas; what is over fills the free places of other shards in order."""
    wished = {row["wish"]: row["n"] for row in placed.groupBy("wish").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(wished.values())
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    asked = [wished.get(s, 0) for s in range(shards)]

    def per_shard(values: list[int], shard: Column) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("bigint") for v in values)), shard + 1)

    over = [max(0, a - q) for a, q in zip(asked, quota)]
    over_before = [sum(over[:s]) for s in range(shards)]
    room = [max(0, q - a) for a, q in zip(asked, quota)]
    room_before = [sum(room[:s]) for s in range(shards)]

    fits = F.col("place") < per_shard(quota, F.col("wish"))
    queue = F.col("place") - per_shard(quota, F.col("wish")) + per_shard(over_before, F.col("wish"))
    other = F.lit(0)
    for s in range(shards):
        if room[s]:
            other = F.when(queue >= room_before[s], F.lit(s)).otherwise(other)
    shard = F.when(fits, F.col("wish")).otherwise(other)
    slot = F.when(fits, F.col("place")).otherwise(
        queue - per_shard(room_before, other) + per_shard(asked, other))
    return placed.select("doc_id", "size", "text_crc32", "link", "free", shard.alias("shard"), slot.alias("slot"))


def _votes(placed: DataFrame) -> DataFrame:
    """Per group of linked documents: the shard with most of them, and how many lie elsewhere."""
    held = placed.where("not free").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    return held.groupBy("link").agg(
        F.max(F.struct("n", F.xxhash64("link", "shard"), "shard"))["shard"].alias("most"),
        (F.sum("n") - F.max("n")).alias("apart"))


def balanced_shards(nodes: DataFrame, shards: int = SHARDS, rounds: int = MAX_ROUNDS) -> DataFrame:
    """Assign ``nodes(doc_id, size, text_crc32, link)`` to shards ``0 .. shards - 1``.

    Documents with the same ``link`` value are linked; null links nothing.
    Returns the nodes with ``shard`` and ``slot``, gapless from 0 in each
    shard. Shards' row counts differ by one at most. A group larger than a
    shard fills the room of others. No rows give no rows; rows that repeat an
    id each get a slot.
    """
    members = nodes.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    wishes = (nodes.join(members.hint("merge"), "link", "left")
              .withColumn("free", F.col("members").isNull()).drop("members")
              .withColumn("wish", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")))
    placed = _granted(_places(wishes), shards)
    apart = None
    for _ in range(rounds):
        votes = saved(_votes(placed), "votes")
        now = votes.agg(F.coalesce(F.sum("apart"), F.lit(0))).first()[0]
        if now == 0 or apart is not None and now >= apart:
            break
        apart = now
        # Only groups that are split need asking; the votes' side may be large, so both are shuffled.
        asked = placed.join(votes.select("link", "most").hint("merge"), "link", "left")
        placed = _granted(_places(asked.withColumn("wish", F.coalesce("most", "shard")).drop("most", "shard", "slot")), shards)
    return placed


def text_nodes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as nodes linked by equal texts; a null text has no bytes and equals the empty text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, equal texts together as far as equal row counts allow."""
    nodes = saved(text_nodes(documents(spark, data_dir)), "nodes")
    return balanced_shards(nodes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
