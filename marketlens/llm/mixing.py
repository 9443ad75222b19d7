"""Mixes sources to target weights with a low-discrepancy schedule.

Every source is shuffled into a stream of words, repeated as often as its
target asks, and cut into blocks of equal length. The slots of the mix are
golden-ratio points, placed on the sources' cumulative shares: any stretch of
the schedule holds each source close to its share. A source's k-th slot takes
its k-th block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import WORD, numbered, read, unused_name, with_running_total, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096
# Fractional part of the golden ratio, in 2^-32 steps: slot n lies at n times
# this, modulo 2^32. Points repeat after 2^31 slots.
GOLDEN = 2654435769
CELLS = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take per source from its ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words. No target exceeds ``most_repeats`` times
    its source; what is cut goes to the others by weight until none is above.
    That ends where each target is the lesser of its limit and its weight times
    one common level. Sources reach their limit in the order of limit by
    weight, so running sums find the level. One row per source is handled
    here, in one task.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(named) - 1) % len(weights)
    table = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    table = table.withColumn("limit", F.col("source_size") * float(most_repeats))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    everything = Window.partitionBy()
    table = (table
             .withColumn("left", share * F.sum("source_size").over(everything)
                         - F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit"))
             .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("level", F.col("left") / F.col("open")))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "key", "level"))).over(everything)
    return (table
            .withColumn("target", F.least("limit", F.coalesce(level["level"] * F.col("weight"), F.col("limit"))))
            .select("key", "source", "source_size", "weight", "target"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slot of each block: key, nth_block and slot."""
    spark = targets.sparkSession
    slots = targets.agg(F.sum(F.ceil(F.col("target") / block_words))).first()[0] or 0
    shares = Window.orderBy("key")
    everything = Window.partitionBy()
    upto = F.sum("target").over(shares.rowsBetween(Window.unboundedPreceding, 0))
    ranges = (targets.where("target > 0")
              .withColumn("total", F.sum("target").over(everything))
              .withColumn("end", F.round(upto / F.col("total") * float(2 ** 32)).cast("long"))
              .withColumn("start", F.lag("end", 1, 0).over(shares)))
    cell = 2 ** 32 // CELLS
    ranges = ranges.where("end > start").select("key", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") / cell), F.floor((F.col("end") - 1) / cell))).alias("cell"))
    points = (spark.range(int(slots)).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod((F.col("slot") % 2 ** 31) * GOLDEN, F.lit(2 ** 32)))
              .withColumn("cell", F.floor(F.col("point") / cell)))
    dealt = (points.join(ranges, "cell").where("point >= start and point < end")
             .select("key", "slot", F.lit(1).cast("long").alias("one"),
                     # keeps slot order: the top bits of the order name the block
                     (F.col("slot") * ((2 ** 63 - 1) // max(1, int(slots)))).alias("spot")))
    ranked = with_running_total(written(dealt, "slots"), "key", "spot", ["slot"], "one")
    return ranked.select("key", F.col("before").alias("nth_block"), "slot")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, **targets) -> DataFrame:
    """The mix as pieces of documents: doc_id, size, source, source_size,
    target, pass (which repeat of its source, from 0), slot, first_word and words,
    for documents of row, doc_id, source and text; ``row`` is passed on.

    The pieces of a slot make up one block of ``block_words`` words; only a
    source's last block is shorter, which makes its total its target, rounded.
    A block whose source got too few slots follows behind the last slot. A
    document that isn't taken has one row with 0 words and a null slot: empty
    and null texts among them. Repeated rows count separately. The order
    depends on texts and ids alone, so reruns agree.
    """
    sized = written(docs.select(
        "row", "doc_id", "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit("mix")).alias("spot"),
    ), "mix-sizes")
    sources = written(source_targets(
        sized.groupBy("key", "source").agg(F.sum("size").alias("source_size")), **targets), "mix-targets")
    stream = with_running_total(sized, "key", "spot", ["doc_id", "size", "row"], "size")
    stream = stream.join(sources.drop("source", "weight"), "key")
    end = F.round("target").cast("long")
    passes = F.when((F.col("size") > 0) & (end > F.col("before")),
                    F.sequence(F.lit(0).cast("long"), F.floor((end - F.col("before") - 1) / F.col("source_size"))))
    begin = F.col("before") + F.col("pass") * F.col("source_size")
    pieces = (stream.withColumn("pass", F.explode_outer(passes))
              .withColumn("from", begin)
              .withColumn("to", F.least(begin + F.col("size"), end))
              .withColumn("nth_block", F.explode_outer(F.sequence(
                  F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words))))
              .withColumn("piece", F.greatest("from", F.col("nth_block") * block_words))
              .withColumn("words", F.coalesce(
                  F.least("to", (F.col("nth_block") + 1) * block_words) - F.col("piece"), F.lit(0))))
    slots = slot_schedule(sources, block_words)
    behind = (F.lit(2 ** 40) + F.col("nth_block"))
    return (pieces.join(slots, ["key", "nth_block"], "left")
            .select("row", "doc_id", "size", "source", "source_size", "target", "pass",
                    F.when(F.col("words") > 0, F.coalesce("slot", behind)).alias("slot"),
                    (F.col("piece") - F.col("from")).alias("first_word"), "words"))


def words_taken(docs: DataFrame, **settings) -> DataFrame:
    """row, doc_id, source, size, source_size, target, taken, the words that the
    mix takes of a document, repeats counted, and first_slot, the slot where it
    first does; null if it never does."""
    return (mix_sources(docs, **settings).groupBy("row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` in the order of the mix, as often as it takes them: one copy at
    the slot where each repeat begins, if the repeat takes half of the words or
    more. Documents that the mix doesn't reach go, and so do those without words.

    Rows are sorted by slot across the partitions, so written files keep that
    order, and every stretch of them holds the sources near their shares.
    """
    rows, row = numbered(docs)
    slot = unused_name(rows, "slot")
    copies = (mix_sources(rows.select(F.col(row).alias("row"), "doc_id", "source", "text"), **settings)
              .where("words > 0").groupBy("row", "size", "pass")
              .agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
              .where("2 * taken >= size").select(F.col("row").alias(row), F.col("slot").alias(slot)))
    placed = rows.join(copies, row)
    order = (slot, F.xxhash64(row))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop(row, slot)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and from which slot on."""
    docs = numbered(read(spark, source_dir, "documents").select("doc_id", "source", "text"))[0]
    return words_taken(docs).drop("row")
