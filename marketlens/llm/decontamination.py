"""Finds benchmark items that leaked into training documents.

The items form BM25 indexes with block maxima, built by tasks and kept in the
shared folder, so the benchmark may be of any size. Every passage of every document
is a query; blocks of items that can't reach the threshold are skipped, the
rest are scored in full. An item found counts as leaked if both its question
and its answer recur in the passage.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import file_store, map_batches, numbered, read, written
from marketlens.session import fresh_dir

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE = 3
STRIDE = 128
BLOCK_ITEMS = 4
INDEX_BYTES = 4 * 2 ** 20
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = bytes(code for code in range(128) if not chr(code).isalnum())
TO_SPACES = bytes.maketrans(BETWEEN_WORDS, b" " * len(BETWEEN_WORDS))
LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def words(text: str) -> list[bytes]:
    return text.lower().encode().translate(TO_SPACES).split()


def shingles(tokens: list[bytes], size: int = SHINGLE) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words in order."""
    return list(zip(*(tokens[n:] for n in range(size))))


def slices(bounds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The numbers from ``bounds[n]`` up to ``bounds[n + 1]`` for each n of
    ``chosen``, one range after another."""
    begins = bounds[chosen]
    sizes = bounds[chosen + 1] - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ItemIndex:
    """A BM25 index of benchmark items. An item's weights are divided by their
    sum, so a passage with all its words scores 1. ``frequency`` has the number
    of items with a word, 1 if absent, ``count`` that of all items and
    ``mean_words`` their mean length; all are over the whole benchmark."""

    def __init__(self, items: list[tuple[int, str]], frequency: dict[bytes, int], count: int, mean_words: float):
        split = [(item_id, words(text), len(words(text.rpartition("\n")[0])))
                 for item_id, text in items]
        # Items of like length share a block, as their weights are alike.
        split = sorted((row for row in split if row[1]), key=lambda row: (len(row[1]), row[1]))
        self.items = [item_id for item_id, _, _ in split]
        # The last line is the answer; an item of one line is all question. A
        # shingle belongs to the part that it ends in.
        self.parts = []
        for _, tokens, question in split:
            size = min(SHINGLE, len(tokens))
            runs, border = shingles(tokens, size), max(0, (question or len(tokens)) - size + 1)
            self.parts.append((size, set(runs[:border]), set(runs[border:])))
        self.stride = max([STRIDE, *(len(tokens) for _, tokens, _ in split)])
        postings = defaultdict(list)
        for place, (_, tokens, _) in enumerate(split):
            weights = {}
            for term in set(tokens):
                times = tokens.count(term)
                having = frequency.get(term, 1)
                rarity = math.log(1 + (count - having + 0.5) / (having + 0.5))
                weights[term] = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * len(tokens) / mean_words))
            for term, weight in weights.items():
                postings[term].append((place, weight / sum(weights.values())))
        self.terms = {term: number for number, term in enumerate(postings)}
        # Postings lie by term and then by place. A cell is the run of a term's
        # postings in one block of items; only cells with postings exist.
        of = np.repeat(np.arange(len(postings)), [len(found) for found in postings.values()])
        self.places, self.weights = (np.array(column) for column in zip(*(pair for found in postings.values() for pair in found))
                                     ) if postings else (np.zeros(0, np.int64), np.zeros(0))
        self.blocks = -(-len(split) // BLOCK_ITEMS)
        cells, begins = np.unique(of * self.blocks + self.places // BLOCK_ITEMS, return_index=True)
        self.block = cells % max(1, self.blocks)
        self.most = np.maximum.reduceat(self.weights, begins) if len(begins) else np.zeros(0)
        self.postings = np.append(begins, len(of))
        self.cells = np.searchsorted(cells, np.arange(len(postings) + 1) * self.blocks)

    def retrieve(self, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        """Places and scores of all items that a passage of these distinct
        terms reaches the threshold with."""
        cells = slices(self.cells, terms)
        reach = np.bincount(self.block[cells], self.most[cells], self.blocks)
        live = reach >= THRESHOLD - 1e-5
        if not live.any():
            return
        chosen = slices(self.postings, cells[live[self.block[cells]]])
        scores = np.bincount(self.places[chosen], self.weights[chosen])
        for place in np.flatnonzero(scores >= THRESHOLD):
            yield int(place), float(scores[place])

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """The items leaked into a text: score and overlap of question and
        answer by item place, from the passage that scores highest."""
        tokens, found = words(text or ""), {}
        if not self.items or not tokens:
            return found
        terms = np.fromiter(map(self.terms.get, tokens, repeat(-1)), np.int64, len(tokens))
        # Passages of two strides overlap by one, so each item lies whole in one.
        for begin in range(0, max(1, len(tokens) - self.stride), self.stride):
            end = min(len(tokens), begin + 2 * self.stride)
            inside = np.unique(terms[begin:end])
            here = {}
            for place, score in self.retrieve(inside[inside >= 0]):
                size, *parts = self.parts[place]
                if size not in here:
                    here[size] = set(shingles(tokens[begin:end], size))
                question, answer = (len(part & here[size]) / len(part) if part else 1.0 for part in parts)
                if min(question, answer) >= OVERLAP and score > found.get(place, (0,))[0]:
                    found[place] = (score, question, answer)
        return found


def write_indexes(items: DataFrame, index_bytes: int = INDEX_BYTES) -> list[str]:
    """Writes indexes that cover all items to the shared folder and returns
    their paths. Each is built by one task, from about ``index_bytes`` of text.
    Word counts are over all items, so how they are split changes no score. Null
    texts are left out.
    """
    spark = items.sparkSession
    rows, row = numbered(items.select("item_id", "text"))
    rows = rows.where("text is not null").withColumnRenamed(row, "row")
    tokens = F.filter(F.split(F.lower("text"), r"[\x00-\x7F&&[^a-z0-9]]+"), lambda word: word != "")
    whole = rows.agg(F.count("*").alias("count"), F.sum(F.octet_length("text")).alias("bytes"),
                     F.avg(F.size(tokens)).alias("words")).first()
    if not whole["bytes"]:
        return []
    terms = rows.select("row", F.explode(F.array_distinct(tokens)).alias("term"))
    known = (terms.join(terms.groupBy("term").agg(F.count("*").alias("having")).where("having > 1"), "term")
             .groupBy("row").agg(F.collect_list("term").alias("terms"), F.collect_list("having").alias("having")))
    parts = math.ceil(whole["bytes"] / index_bytes)
    count, mean_words, folder = whole["count"], max(1.0, whole["words"]), fresh_dir(spark, "item-indexes")

    def build(part: pd.DataFrame) -> pd.DataFrame:
        frequency = {}
        for terms, having in zip(part["terms"], part["having"]):
            if terms is not None:
                frequency.update(zip((term.encode() for term in terms), map(int, having)))
        store, inner = file_store(folder)
        store.create_dir(inner)
        name = uuid.uuid4().hex
        named = [None if item_id is None else int(item_id) for item_id in part["item_id"]]
        index = ItemIndex(list(zip(named, part["text"])), frequency, count, mean_words)
        with store.open_output_stream(f"{inner}/{name}") as out:
            pickle.dump(vars(index), out)
        return pd.DataFrame({"path": [f"{folder}/{name}"]})

    # Ids may be null, which pandas keeps as None only among objects.
    placed = (rows.join(known, "row", "left").withColumn("item_id", F.col("item_id").cast("string"))
              .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts))))
    built = written(placed.groupBy("part").applyInPandas(build, "path string"), "item-index-paths")
    return sorted(path for path, in built.collect())


def each_index(paths: list[str], held: dict[str, ItemIndex]) -> Iterator[ItemIndex]:
    """The indexes of ``write_indexes``, one at a time. ``held`` keeps the last,
    so a task reads a single index only once."""
    for path in paths:
        if path not in held:
            held.clear()
            store, inner = file_store(path)
            index = ItemIndex.__new__(ItemIndex)
            with store.open_input_stream(inner) as stream:
                vars(index).update(pickle.loads(stream.read()))
            held[path] = index
        yield held[path]


def find_leaks(docs: DataFrame, items: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per document and item leaked into it: doc_id, item_id, score and
    the share of the question's and the answer's shingles found.

    Clean documents have no row, nor have null and empty texts. Repeated rows of
    ``docs`` or ``items`` are each reported. Documents are read once; each batch
    of them meets one index after another.
    """
    paths = write_indexes(items, index_bytes)
    names = [field.split()[0] for field in LEAKS.split(", ")]
    kinds = [pa.int64()] * 2 + [pa.float64()] * 3

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for index in each_index(paths, held):
                rows = [(doc_id.as_py(), index.items[place], *figures) for doc_id, text in zip(*batch.columns)
                        for place, figures in index.leaks(text.as_py()).items()]
                yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(match, LEAKS)


def without_leaks(docs: DataFrame, items: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` without the documents that an item leaked into."""
    paths = write_indexes(items, index_bytes)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for index in each_index(paths, held):
                batch = batch.filter(pa.array([not index.leaks(text.as_py()) for text in batch.column(place)], pa.bool_()))
            yield batch

    return map_batches(docs, keep)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items found in documents."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
