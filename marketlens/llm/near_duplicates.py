"""Groups near-duplicate documents.

Banded MinHash finds which documents may be alike. Odd sketches, parity bitmaps
of the MinHash samples, tell by the bits that differ which of them are worth a
look, and a link counts once the full shingle sets confirm it. Linked documents
form a group, named by its smallest doc_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashes import mixed, windows
from marketlens.llm.tables import numbered, read, written

SHINGLE = 5
PERCENT = 85
ROWS = 4
SAMPLES = 128
BITS = 512
# The bands may miss this share of the pairs that are just alike enough.
MISSED = 1e-5
# Standard errors that a sketch's estimate may lie below the true similarity. At
# 80 and at 85 in 100, this too passes over less than one pair in 100,000.
ERRORS = 5.25
BLOCK = 128

CASE = np.arange(256, dtype=np.uint8)
CASE[ord("A"):ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
FACTORS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``SHINGLE`` words, A-Z in lower
    case; with fewer words the whole sequence is one, without words none is."""
    data = np.frombuffer(text.encode(), np.uint8)
    solid = ~IS_SPACE[data]
    begins = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
    if not len(begins):
        return np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))[:len(data)] if begins[0] == 0 else None
    if place is None:
        data, solid, begins = data[begins[0]:], solid[begins[0]:], begins - begins[0]
        place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    values = mixed(CASE[data].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1))
    values[~solid] = 0
    tokens = mixed(np.add.reduceat(values, begins))
    size = min(SHINGLE, len(tokens))
    return np.unique(windows(tokens, size) + np.uint64(size))


def set_name(shingles: np.ndarray) -> bytes:
    """16 bytes that name a set."""
    return np.array([mixed(shingles).sum(), mixed(shingles ^ FACTORS[0]).sum()], np.uint64).tobytes()


def samples(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values of a set."""
    least = np.full(SAMPLES, 2 ** 64 - 1, np.uint64)
    for begin in range(0, len(shingles), 1024):
        spread = shingles[begin:begin + 1024] * FACTORS[:, None]
        np.minimum(least, (spread ^ (spread >> np.uint64(31))).min(1), out=least)
    return least


def odd_sketch(least: np.ndarray) -> bytes:
    """The parity of the samples that fall on each of ``BITS`` bits."""
    return np.packbits(np.bincount((mixed(least * FACTORS) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).tobytes()


def band_count(percent: int) -> int:
    """Bands that it takes to find pairs of this similarity."""
    bands = math.ceil(math.log(MISSED) / math.log(max(MISSED, 1 - (percent / 100) ** ROWS))) if percent > 0 else math.inf
    if bands * ROWS > SAMPLES:
        raise ValueError(f"{SAMPLES} samples are too few to find pairs that share {percent} in 100 shingles")
    return bands


def most_differing_bits(percent: int) -> int:
    """Bits that two sketches may differ in and still be worth a look."""
    alike = percent / 100
    differing = 2 * SAMPLES * (1 - alike + ERRORS * math.sqrt(alike * (1 - alike) / SAMPLES))
    return math.ceil(BITS / 2 * (1 - math.exp(-2 * differing / BITS)))


def sketches(docs: DataFrame, n_bands: int) -> DataFrame:
    """row, doc_id, node, n_shingles, bands and odd of every document (row,
    doc_id, text); ``node`` names its shingle set and is null without words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, bands, odd = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py() or "")
                sizes.append(len(shingles))
                least = samples(shingles)
                names.append(set_name(shingles) if len(shingles) else None)
                keys = windows(least[:n_bands * ROWS], ROWS)[::ROWS] + np.arange(n_bands, dtype=np.uint64)
                bands.append(keys.view(np.int64))
                odd.append(odd_sketch(least))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(names, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(odd, pa.binary())],
                ["row", "doc_id", "node", "n_shingles", "bands", "odd"])

    return docs.mapInArrow(
        sketch, "row long, doc_id long, node binary, n_shingles long, bands array<long>, odd binary")


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of the given nodes (node, row), worked out again from their
    texts: to keep those of all documents would take more than the texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])

    return docs.join(nodes, "row").select("node", "text").mapInArrow(find, "node binary, shingles binary")


def by_task(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[int, list[list]]]:
    """The rows of each task number in a stream sorted by ``task``."""
    task, rows = None, []
    for batch in batches:
        for number, *row in zip(*(batch.column(name).to_pylist() for name in ["task", *columns])):
            if number != task:
                if len(rows) > 1:
                    yield task, rows
                task, rows = number, []
            rows.append(row)
    if len(rows) > 1:
        yield task, rows


def may_link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The members of each task whose sketch is close to that of a member that
    they aren't yet grouped with."""
    most = most_differing_bits(percent)
    for task, rows in by_task(batches, ["node", "label", "odd"]):
        bits = np.frombuffer(b"".join(odd for _, _, odd in rows), np.uint64).reshape(len(rows), -1)
        label = np.unique([label for _, label, _ in rows], return_inverse=True)[1]
        near = np.zeros(len(rows), bool)
        for n in range(len(rows)):
            near[n] = ((np.bitwise_count(bits ^ bits[n]).sum(1) <= most) & (label != label[n])).any()
        kept = [rows[n][0] for n in np.flatnonzero(near)]
        yield pa.RecordBatch.from_arrays([pa.array([task] * len(kept), pa.int64()), pa.array(kept, pa.binary())], ["task", "node"])


def common(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of all pairs of sets."""
    values, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    order = np.argsort(values, kind="stable")
    values, of = values[order], of[order]
    number = np.cumsum(np.append(False, values[1:] != values[:-1]))
    shared = np.bincount(number)[number] > 1
    number, of = np.unique(number[shared], return_inverse=True)[1], of[shared]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, number[-1] + 1 if len(number) else 0, 4096):
        here = slice(*np.searchsorted(number, [begin, begin + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[of[here], number[here] - begin] = 1
        total += has @ has.T
    return total


def confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links among the members of each task, by their full sets: as many as it
    takes to connect those that belong together."""
    for _, rows in by_task(batches, ["node", "shingles"]):
        sets = [np.frombuffer(shingles, np.uint64) for _, shingles in rows]
        sizes = np.array([len(found) for found in sets], np.float64)
        both = common(sets).astype(np.float64)
        linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
        links, open_ = [], np.ones(len(rows), bool)
        for start in range(len(rows)):
            front = [start] if open_[start] else []
            open_[start] = False
            while front:
                found = np.flatnonzero(linked[front.pop()] & open_)
                open_[found] = False
                front.extend(found)
                links += [(rows[start][0], rows[n][0]) for n in found]
        yield pa.RecordBatch.from_arrays([pa.array([link[n] for link in links], pa.binary()) for n in (0, 1)], ["one", "other"])


def beside_neighbours(members: DataFrame) -> DataFrame:
    """task, node, label and odd: members (bucket, node, label, odd) of a bucket
    meet in tasks of up to two blocks of about ``BLOCK``, each block with the
    next one. So a bucket of any size takes rows in proportion to its members."""
    sizes = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    places = F.when(F.col("blocks") <= 2, F.array(F.lit(0).cast("long"))).otherwise(F.array(own, F.pmod(own + 1, F.col("blocks"))))
    return (members.join(sizes, "bucket").withColumn("place", F.explode(places))
            .select(F.xxhash64("bucket", "place").alias("task"), "node", "label", "odd"))


def beside_other_labels(members: DataFrame) -> DataFrame:
    """task, node, label and odd: all members (bucket, node, label, odd) of a
    bucket that have different labels meet.

    A label of more than ``BLOCK`` members in a bucket has blocks of its own,
    which meet those of other labels but not each other. Small labels share
    blocks, which all meet. Rows grow with the pairs that are still open, not
    with the square of a group that is already one.
    """
    large = F.col("members") > BLOCK
    buckets = (members.groupBy("bucket", "label").agg(F.count("*").alias("members")).groupBy("bucket")
               .agg(F.count("*").alias("labels"), F.ceil(F.sum(F.when(large, 0).otherwise(F.col("members"))) / BLOCK).alias("shared"),
                    F.collect_list(F.when(large, F.struct("label", F.ceil(F.col("members") / BLOCK).alias("blocks")))).alias("large"))
               .where("labels > 1"))

    def blocks(of: Column, count: Column) -> Column:
        numbers = F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1)).otherwise(F.array().cast("array<long>"))
        return F.transform(numbers, lambda number: F.xxhash64(of, number))

    nobody = F.lit("").cast("binary")
    own = F.filter("large", lambda group: group["label"] == F.col("label"))
    block = F.when(F.size(own) > 0, F.xxhash64("label", F.pmod(F.xxhash64("node"), F.get(own, F.lit(0))["blocks"]))).otherwise(
        F.xxhash64(nobody, F.pmod(F.xxhash64("node"), F.col("shared"))))
    others = F.flatten(F.transform(F.filter("large", lambda group: group["label"] != F.col("label")),
                                   lambda group: blocks(group["label"], group["blocks"])))
    return (members.join(buckets, "bucket").withColumn("block", block)
            .withColumn("other", F.explode(F.concat(blocks(nobody, F.col("shared")), others)))
            .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "node", "label", "odd"))


def confirmed_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between those that share a task and have different labels. Only
    links that connect something new leave a task."""
    worth = (placed.repartition("task").sortWithinPartitions("task").mapInArrow(lambda batches: may_link(batches, percent), "task long, node binary"))
    return (worth.join(sets, "node").repartition("task").sortWithinPartitions("task")
            .mapInArrow(lambda batches: confirm(batches, percent), "one binary, other binary"))


def components(links: DataFrame, name: str) -> DataFrame:
    """node and label, the least node that it is linked with over any number of
    links. Each round points every node at the least label around it and then
    at that label's own, until nothing changes."""
    links = written(links.where("one <> other").distinct(), f"{name}-links")
    around = links.union(links.select("other", "one"))
    labels = written(around.groupBy(F.col("one").alias("node")).agg(F.min("other").alias("least"))
                     .select("node", F.least("node", "least").alias("label")), f"{name}-labels")
    while True:
        near = (around.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy(F.col("one").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # A label that points on is followed: the ends of a chain meet in few rounds.
        onward = labels.where("node <> label").select(F.col("node").alias("label"), F.col("label").alias("onward"))
        following = written(lower.join(onward, "label", "left").select(
            "node", "old", F.coalesce("onward", "label").alias("label")), f"{name}-labels")
        labels = following.select("node", "label")
        if following.where("old <> label").isEmpty():
            return labels


def grouped_rows(docs: DataFrame, percent: int) -> DataFrame:
    """row, doc_id, n_shingles, component_id and ``first`` for documents of row,
    doc_id and text. ``first`` is true for one row of each group, that of the
    smallest doc_id, and for all documents without words."""
    sketched = written(sketches(docs, band_count(percent)), "sketches")
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    nodes = written(sketched.where("node is not null").groupBy("node")
                    .agg(F.min(by_id).alias("least"), F.first("bands").alias("bands"), F.first("odd").alias("odd")), "nodes")
    members = nodes.select("node", "odd", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = written(members.join(crowded, "bucket"), "members")
    wanted = nodes.select("node", "least.row").join(members.select("node").distinct(), "node")
    sets = written(shingle_sets(docs.select("row", "text"), wanted), "shingles")
    # First each node looks into one bucket: two copies that only have each
    # other choose the same one.
    chosen = members.groupBy("node").agg(F.min("bucket").alias("bucket"), F.first("odd").alias("odd")).withColumn("label", F.col("node"))
    links = written(confirmed_links(beside_neighbours(chosen), sets, percent), "links")
    # While crowded buckets hold several labels, one member of each looks for the
    # others. What that leaves apart then meets in full.
    while True:
        labels = components(links, "some")
        labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        undecided = (labelled.groupBy("bucket").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
                     .where("low < high").select("bucket", "size"))
        labelled = written(labelled.join(undecided, "bucket"), "undecided")
        speakers = (labelled.where(F.col("size") > BLOCK).groupBy("bucket", "label")
                    .agg(F.min(F.struct("node", "odd")).alias("one")).select("bucket", "label", "one.*"))
        more = written(confirmed_links(beside_neighbours(speakers), sets, percent), "links")
        if more.isEmpty():
            break
        links = links.union(more)
    labels = components(links.union(confirmed_links(beside_other_labels(labelled), sets, percent)), "all")
    grouped = nodes.select("node", "least").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = grouped.join(grouped.groupBy("label").agg(F.min("least").alias("head")), "label").select("node", "head")
    alone = F.col("node").isNull()
    return (sketched.select("row", "doc_id", "node", "n_shingles").join(named, "node", "left")
            .select("row", "doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
                    (alone | (F.col("row") == F.col("head.row"))).alias("first")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of 5-word shingles share at least
    ``percent`` in 100 of their union. component_id is the smallest doc_id that links reach,
    and kept is true where that is the document's own. Documents without words
    are linked with nothing. Equal sets are one node of the search, so exact
    copies cost nothing; repeated rows each have their own row. A null doc_id is
    above all others. ``docs`` must be a stored table, as it is read twice.
    """
    grouped = grouped_rows(numbered(docs.select("doc_id", "text"))[0], percent)
    return grouped.select("doc_id", "n_shingles", "component_id",
                          F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_per_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the
    smallest doc_id, and all documents without words."""
    rows, row = numbered(docs)
    grouped = grouped_rows(rows.select(F.col(row).alias("row"), "doc_id", "text"), percent)
    firsts = grouped.where("first").select(F.col("row").alias(row))
    return rows.join(firsts, row, "left_semi").drop(row)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, source_dir, "documents"))
