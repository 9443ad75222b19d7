"""Prefix trie of conversations: every opening that conversations share is a node.

Turns become ids, which stand in positional columns of a few turns each. One
ROLLUP over these columns aggregates all openings at once. Longer conversations go on in further rows with
the same columns, keyed by the node that the row before ends in. So the number of
jobs doesn't depend on how long conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import WORD, in_order, read, written

COLUMNS = 4
# A node is named by sums over its turns of three 40-bit hashes of turn and place.
PARTS = (1, 2, 3)
# Members of a node whose ids share all but the last so many bits are joined first.
LIST_BITS = 12


def turn_parts(turn: Column, place: Column) -> list[Column]:
    return [F.shiftrightunsigned(F.xxhash64(F.lit(part), turn, place), 24) for part in PARTS]


def turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of up to ``COLUMNS`` turns: conv_id, block (their number), from1 to
    from3 (the node that the rows before end in), turn0 and on (ids of turns, null
    behind the last) and words0 and on (words of all turns before each)."""
    text = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    named = written(turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").alias("number"), text[0].alias("role"),
        F.unhex(F.md5(F.concat(F.octet_length(text[0]).cast("string"), F.lit(":"), *text))).alias("turn"),
        F.regexp_count(text[1], F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("one")), "turns")
    placed = in_order(named, "conv_id", ["number", "role", "turn"], ["one", "words"])
    parts = turn_parts(F.col("turn"), F.col("before_one"))
    slot = F.col("before_one") % COLUMNS
    at = lambda n, column: F.max(F.when(slot == n, column))
    rows = placed.groupBy("conv_id", F.floor(F.col("before_one") / COLUMNS).alias("block")).agg(
        *(F.sum(part).alias(f"sum{n}") for n, part in zip(PARTS, parts)),
        *(at(n, F.col("turn")).alias(f"turn{n}") for n in range(COLUMNS)),
        *(at(n, F.col("before_words")).alias(f"words{n}") for n in range(COLUMNS)),
        F.max(F.col("before_words") + F.col("words")).alias("words"))
    earlier = in_order(written(rows, "turn-rows"), "conv_id", ["block"], [f"sum{n}" for n in PARTS])
    silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(named, "conv_id", "left_anti")
    columns = ["conv_id", "block", *(F.col(f"before_sum{n}").alias(f"from{n}") for n in PARTS),
               *(f"turn{n}" for n in range(COLUMNS)), *(f"words{n}" for n in range(COLUMNS)), "words"]
    zero = F.lit(0).cast("long")
    return written(earlier.select(*columns).union(silent.select(
        "conv_id", zero, *(zero for _ in PARTS), *(F.lit(None).cast("binary") for _ in range(COLUMNS)),
        *(F.lit(None).cast("long") for _ in range(COLUMNS)), zero)), "turn-rows")


def rolled_up(rows: DataFrame, **aggregates: str) -> DataFrame:
    """One row per node: depth, before (words of all turns but the last), node
    and parent (their names) and the ``aggregates`` over its members."""
    turns = [f"turn{n}" for n in range(COLUMNS)]
    wanted = ", ".join(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    words = ", ".join(f"min(words{n}) AS words{n}" for n in range(COLUMNS))
    # Bits of grouping_id tell which columns, from the last one, are rolled up.
    found = rows.sparkSession.sql(
        f"SELECT block, from1, from2, from3, {', '.join(turns)}, {COLUMNS} - bit_count(grouping_id()) AS used, {words}, {wanted} "
        f"FROM {{rows}} GROUP BY block, from1, from2, from3, ROLLUP ({', '.join(turns)})", rows=rows)
    last = F.when(F.col("used") == 0, F.col("block") == 0)
    for n in range(COLUMNS):
        last = last.when(F.col("used") == n + 1, F.col(turns[n]).isNotNull())
    place = [F.col("block") * COLUMNS + n for n in range(COLUMNS)]

    def name(turns_in: Column) -> Column:
        sums = [F.col(f"from{part}") for part in PARTS]
        for n in range(COLUMNS):
            sums = [total + F.when(turns_in > n, value).otherwise(F.lit(0))
                    for total, value in zip(sums, turn_parts(F.col(turns[n]), place[n]))]
        return F.struct(*(total.alias(f"part{part}") for part, total in zip(PARTS, sums)))

    before = F.coalesce(*(F.when(F.col("used") == n + 1, F.col(f"words{n}")) for n in range(COLUMNS)), F.lit(0))
    return found.where(last).select((F.col("block") * COLUMNS + F.col("used")).alias("depth"), before.alias("before"),
                                    name(F.col("used")).alias("node"), F.when((F.col("block") > 0) | (F.col("used") > 0), name(F.col("used") - 1)).alias("parent"),
                                    *aggregates)


def ends(rows: DataFrame) -> DataFrame:
    """node and ends_sha256: the digest of the ids of conversations that end
    there, ascending and joined by commas. Ids are joined in short runs; the
    runs of a node then pass through one task without being held."""
    lasts = rows.groupBy("conv_id").agg(F.max_by(F.struct(*(name for name in rows.columns if name != "conv_id")), "block").alias("last")).select("conv_id", "last.*")
    place = [F.col("block") * COLUMNS + n for n in range(COLUMNS)]
    values = [turn_parts(F.col(f"turn{n}"), place[n]) for n in range(COLUMNS)]
    node = F.struct(*((sum((F.when(F.col(f"turn{n}").isNotNull(), values[n][part - 1]).otherwise(F.lit(0)) for n in range(COLUMNS)), F.col(f"from{part}")))
                      .alias(f"part{part}") for part in PARTS))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda found: found.cast("string"))
    runs = lasts.select(node.alias("node"), "conv_id").groupBy("node", F.shiftright("conv_id", LIST_BITS).alias("run")).agg(F.array_join(ids, ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            nodes, totals = [], []
            for key, found in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    total.update(b"," + found.encode())
                    continue
                if node is not None:
                    nodes.append(node)
                    totals.append(total.hexdigest())
                node, total = key, hashlib.sha256(found.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.column("node").type), pa.array(totals, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], batch.column("node").type), pa.array([total.hexdigest()])], ["node", "ends_sha256"])

    parts = ", ".join(f"part{part}: bigint" for part in PARTS)
    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(hashed, f"node struct<{parts}>, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations: conv_id (the least of its
    members, which start with it), depth (its turns), parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.

    ``turns`` has conv_id, turn, role and text. Turns go by number, null first;
    those of equal number by role and then by a hash of the text. A null role or
    text counts as empty, and rows without conv_id are left out. Repeated rows
    are turns of their own. ``conversations`` may name further ones (conv_id)
    that have no turns; they are members of the root alone. No conversations
    give no nodes. Other columns are ignored.

    n_leaves counts the nodes without children in the node's subtree, itself
    included. saved_tokens counts the words that storing every node of the
    subtree once saves over storing them for each member. Both are sums over
    members: from some depth on, a conversation is the least member of its
    nodes, and it shares all turns before with a lesser one.
    """
    rows = turn_rows(turns, turns if conversations is None else conversations)
    first = rolled_up(rows, conv_id="min(conv_id)", n_convs="count(*)")
    nodes = written(first, "openings")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    family = written(nodes.select("conv_id", "depth", "before", "parent").join(parents, "parent", "left").drop("parent"), "openings-family")
    children = family.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    family = written(family.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "openings-family")
    starts = family.groupBy("conv_id").agg(F.min_by("before", "depth").alias("shared"),
                                           F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"))
    lengths = rows.groupBy("conv_id").agg(F.max("words").alias("all_words"))
    values = written(lengths.join(starts, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "all_words").alias("shared"), F.coalesce("leaf", F.lit(0)).cast("long").alias("leaf")), "openings-starts")
    totals = rolled_up(rows.join(values, "conv_id"), conv_id="min(conv_id)", n_convs="count(*)", shared="sum(shared)",
                       own="min_by(shared, conv_id)", n_leaves="sum(leaf)")
    nobody = F.sha2(F.lit(""), 256)
    return (totals.join(family.drop("before"), ["conv_id", "depth"]).join(ends(rows), "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"), "n_leaves",
                    (F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", nobody).alias("ends_sha256")))


def conversation_openings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The openings that the conversations share."""
    return prefix_nodes(read(spark, source_dir, "conversations"))
