"""Shards documents with jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with
no ring or assignment table. Going from n to n + 1 shards moves one key in
n + 1, and only into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read, with_running_total, written

SHARDS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key``; a null key has one too.

    From bucket b a key jumps to floor((b + 1) / r), with r uniform in (0, 1],
    until it would leave the range; the last bucket inside is its shard. The
    draws are hashes of the key and b, so more shards only continue the walk.
    Every jump goes up by at least one, which bounds their number.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2 ** 53))
        following = F.floor(F.least((at + 1) / draw, F.lit(float(2 ** 40))))
        return F.when(following < shards, following).otherwise(at)

    # A walk that has ended stays where it is: the draw at b never changes.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes of the text plus 8),
    text_crc32, law (always ``key``), shard, slot (the document's place in its
    shard, without gaps from 0, in shuffled order) and grown_shard (its shard
    if there were one more).

    A null text counts as empty in size and checksum. Repeated rows get a slot
    each; rows that share a doc_id share the shard. Other columns of ``docs``
    are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = written(docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.xxhash64("doc_id", "text", F.lit("slot")).alias("spot"),
        F.lit(1).cast("long").alias("one"),
    ), "shards")
    placed = with_running_total(keyed, "shard", "spot", ["doc_id", "size", "text_crc32"], "one")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("before").alias("slot"), "grown_shard")


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with its shard by doc_id; a column named shard is replaced."""
    return docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes ``docs`` under ``path``, one ``shard=N`` folder per shard."""
    with_shard(docs, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(read(spark, source_dir, "documents"))
