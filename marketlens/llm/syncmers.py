"""Fingerprints documents by closed syncmers.

A window of ``K`` bytes is a closed syncmer if the least hash of its inner
windows of ``S`` bytes is that of the first or the last one. That depends on
the window alone, so equal passages give equal anchors wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.hashes import joined, mixed, sliding_least, windows
from marketlens.llm.tables import read, written

K, S = 20, 8
KEPT = 64


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and 64-bit hashes of the syncmers of ``text``, in order.
    A text shorter than ``K`` is one anchor, an empty one has none."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < K:
        return (np.zeros(min(1, len(data)), np.int64),
                mixed(np.frombuffer(hashlib.sha1(text).digest()[:8], np.uint64))[:len(data)])
    inner = windows(data, S)
    first, last = inner[:len(data) - K + 1], inner[K - S:]
    least = sliding_least(inner, K - S + 1)
    at = np.flatnonzero((first == least) | (last == least))
    return at, joined(joined(inner[at], inner[at + (K - S) // 2]), inner[at + K - S])


def fingerprint(text: bytes) -> np.ndarray:
    """The ``KEPT`` least anchor hashes of a text, sorted, as 32-bit numbers."""
    found = (anchors(text)[1] >> np.uint64(32)).astype(np.uint32)
    if len(found) > 8 * KEPT:  # the least distinct ones are among these unless values recur
        near = np.unique(np.partition(found, 4 * KEPT)[:4 * KEPT])
        if len(near) >= KEPT:
            return near[:KEPT]
    return np.unique(found)[:KEPT]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated share of common anchors: of the least ``KEPT`` hashes of
    both, the share that both have. Two empty texts are alike."""
    union = np.union1d(one, other)[:KEPT]
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(one, other, assume_unique=True), union).sum() / len(union))


def syncmer_positions(docs: DataFrame) -> DataFrame:
    """doc_id, position (in UTF-8 bytes) and hash of every anchor, for matching
    passages by place. Null and empty texts have none."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at, found = anchors((text or "").encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(at), pa.int64()), pa.array(at, pa.int64()),
                     pa.array(found.view(np.int64))], ["doc_id", "position", "hash"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, position long, hash long")


FIELDS = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")
ENDS = "part int, first_text string, last_text string"
KINDS = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary()}


def record_batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    """``rows`` with the names and kinds of ``fields``."""
    columns = list(zip(*rows)) or [()] * len(fields.split(", "))
    names, kinds = zip(*(field.split() for field in fields.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(column, KINDS[kind]) for column, kind in zip(columns, kinds)], list(names))


def compared(doc_id: int | None, text: str, mark: np.ndarray, following: str, next_mark: np.ndarray) -> tuple:
    """The ``FIELDS`` of a document that ``following`` comes after."""
    half = len(text) // 2
    edited = (text[:len(text) - half] + following[:half]).encode()
    edited_mark = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited).digest(), mark.astype(">u4").tobytes(), edited_mark.astype(">u4").tobytes(),
            likeness(mark, edited_mark), likeness(mark, next_mark))


def compare_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the documents of a sorted partition, each with the next. The
    last one has no next here: its row holds the partition's number and its
    first and last text instead of figures."""
    first, last = None, None
    for batch in batches:
        rows = []
        for part, doc_id, text in zip(*batch.columns[:3]):
            text = text.as_py()
            mark = fingerprint(text.encode())
            if last is None:
                first = text
            else:
                rows.append((*compared(*last[1:], text, mark), None, None, None))
            last = part.as_py(), doc_id.as_py(), text, mark
        yield record_batch(rows, f"{FIELDS}, {ENDS}")
    if last is not None:
        part, doc_id, text, _ = last
        yield record_batch([(doc_id, *[None] * 6, part, first, text)], f"{FIELDS}, {ENDS}")


def compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the last document of each partition with the first of the next."""
    for batch in batches:
        yield record_batch([compared(doc_id, text, fingerprint(text.encode()), following, fingerprint(following.encode()))
                            for doc_id, text, following in zip(*(column.to_pylist() for column in batch.columns))], FIELDS)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last half of the code points, rounded down, by the
    first as many of the next document by descending doc_id; after the last
    document comes the first. A document alone in the table follows itself.
    near_edited and near_next tell how alike the document's fingerprint is to
    that of its edited text and of the next document. A null text is empty, and
    the fingerprint of an empty text is empty. Null ids come last and rows of one
    id are ordered by their texts' hashes. Repeated rows each have their own row.
    Other columns are ignored.

    Documents are sorted across tasks, and each task compares its own. What is
    left is one document per task, which meets the next task's first in a join.
    In between, hashes are stored as bytes, which take half the disk of the hex
    text returned.
    """
    text = F.coalesce("text", F.lit(""))
    order = F.desc_nulls_last("doc_id"), F.desc("spot")
    ordered = (docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("spot"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    found = written(ordered.mapInArrow(compare_inside, f"{FIELDS}, {ENDS}"), "compared")
    ends = found.where("part is not null")
    # One number per task here; their texts don't pass through this window.
    parts = ends.select("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")),
                                                F.min("part").over(Window.partitionBy())).alias("next"))
    firsts = ends.select(F.col("part").alias("next"), F.col("first_text").alias("following"))
    met = ends.join(following, "part").join(firsts, "next").select("doc_id", "last_text", "following")
    fields = [field.split() for field in FIELDS.split(", ")]
    return (found.where("part is null").select(*(name for name, _ in fields)).union(met.mapInArrow(compare_ends, FIELDS))
            .select(*(F.lower(F.hex(name)).alias(name) if kind == "binary" else name for name, kind in fields)))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document, tried against an edit and its neighbour."""
    return compare_with_edits(read(spark, source_dir, "documents"))
