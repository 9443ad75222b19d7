"""Removes every byte that a string of ``MATCH`` bytes covers which also starts
earlier in the corpus.

The texts are parsed into phrases at trigger windows, those whose rolling hash
is the least around them, so equal text is cut alike wherever it stands. Phrases
are grouped by hashes of their trigger and of the text that their strings cover;
in a group of equal ones, all but the first are repeated. Only where phrases
share a trigger but differ are their strings compared one by one, and these are
few, at the edges of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashes import joined, mixed, sliding_least, windows
from marketlens.llm.tables import numbered, read, written

MATCH = 100
TRIGGER = 50
SEGMENT = 2 ** 20
# Bytes of short texts that are hashed together.
TOGETHER = 2 ** 17
PLACE_BITS = np.uint64(2 ** 21 - 1)
# Rows of a map task that are compared with each other before they are sent on.
GATHERED = 2 ** 19
CROWD = 64

# A run of starts as one number; a phrase has at most 51 starts.
RUN_STEP = 64
PACKED_RUN = f"start * {RUN_STEP} + count"
NONE = np.empty(0, np.int64)

CANDIDATE, REPEATED, EDGE = 0, 1, 2
COLUMNS = ("key", "name", "doc", "row", "start", "count")
GROUPED = ("bucket int, kind int, key array<long>, name array<long>, ref array<int>, start array<int>, "
           "count array<byte>, doc array<long>, row array<long>")


def strings(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``TRIGGER`` and of ``MATCH`` bytes."""
    half = windows(data, TRIGGER)
    return half, joined(half[:-TRIGGER], half[TRIGGER:])


def content(text: pa.StringScalar) -> memoryview:
    """The UTF-8 bytes of a text; a null one has none."""
    return memoryview(text.as_buffer() or b"")


def phrases(pieces: list[memoryview]) -> dict[str, np.ndarray]:
    """The phrases of pieces of text, each of ``MATCH`` bytes or more: piece,
    key (its trigger's hash), name (a hash of the phrase and the text up to
    ``MATCH`` bytes from its last start), start in the piece and count of the
    strings that begin in it. Each start is in one phrase. Many pieces are
    hashed together, as most texts are short."""
    sizes = np.array([len(piece) for piece in pieces])
    begins = np.cumsum(sizes) - sizes
    half, whole = strings(np.frombuffer(b"".join(pieces), np.uint8))
    # The low bits hold the place, so the first of equal hashes is the least.
    placed = (half & ~PLACE_BITS) | np.arange(len(half), dtype=np.uint64)
    trigger = (sliding_least(placed, MATCH - TRIGGER + 1) & PLACE_BITS).astype(np.int64)
    new = np.append(True, trigger[1:] != trigger[:-1])
    new[begins] = True
    new[begins[1:] - MATCH + 1] = True  # from here on strings would cross into the next piece
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(new)))
    piece = np.searchsorted(begins, first, "right") - 1
    inside = first + MATCH <= begins[piece] + sizes[piece]
    first, count, piece = first[inside], count[inside], piece[inside]
    at = trigger[first]
    name = joined(whole[first], whole[first + count - 1]) + ((at - first) * RUN_STEP + count).astype(np.uint64)
    return {"piece": piece, "key": half[at].view(np.int64), "name": mixed(name).view(np.int64),
            "start": first - begins[piece], "count": count}


def parsed(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """The phrases of all texts of a batch of row, doc_id and text."""
    row, doc = batch.column("row").to_numpy(), ids(batch)
    pieces, of, begins, held = [], [], [], 0

    def found() -> dict[str, np.ndarray]:
        rows = phrases(pieces)
        piece = rows.pop("piece")
        text = np.array(of)[piece]
        return rows | {"start": rows["start"] + np.array(begins)[piece], "doc": doc[text], "row": row[text]}

    for n, text in enumerate(batch.column("text")):
        text = content(text)
        for begin in range(0, len(text) - MATCH + 1, SEGMENT):
            pieces.append(text[begin:begin + SEGMENT + MATCH - 1])
            of.append(n)
            begins.append(begin)
            held += len(pieces[-1])
            if held >= TOGETHER:
                yield found()
                pieces, of, begins, held = [], [], [], 0
    if pieces:
        yield found()


def spelled(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """Every string that begins in the edges of a batch of row, doc_id, text and
    edges."""
    row, doc = batch.column("row").to_numpy(), ids(batch)
    edges, texts = batch.column("edges"), [content(text) for text in batch.column("text")]
    of = np.repeat(np.arange(len(batch)), edges.value_lengths().to_numpy())
    starts, counts = np.divmod(edges.flatten().to_numpy(), RUN_STEP)
    sizes = counts + MATCH - 1
    for here in np.split(np.arange(len(of)), np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1):
        if not len(here):
            continue
        count = counts[here]
        half, whole = strings(np.frombuffer(b"".join(
            texts[of[n]][starts[n]:starts[n] + sizes[n]] for n in here), np.uint8))
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(np.cumsum(sizes[here]) - sizes[here], count) + nth
        other = mixed(half[at] ^ (half[at + TRIGGER] << np.uint64(1)))
        text = np.repeat(of[here], count)
        # All strings are candidates of one name: whichever is later is repeated.
        yield {"key": (whole[at] ^ other).view(np.int64), "name": other.view(np.int64), "start": np.repeat(starts[here], count) + nth,
               "count": np.ones(len(at), np.int64), "doc": doc[text], "row": row[text]}


def ids(batch: pa.RecordBatch) -> np.ndarray:
    """The doc_ids of a batch, null ones above all others."""
    return batch.column("doc_id").fill_null(2 ** 63 - 1).to_numpy()


def sorted_groups(rows: dict[str, np.ndarray]) -> tuple[dict, np.ndarray, np.ndarray]:
    """Rows by key, name and place in the corpus; whether each is the first of
    its key, and the first of its name."""
    order = np.lexsort([rows[name] for name in ("start", "row", "doc", "name", "key")])
    rows = {name: values[order] for name, values in rows.items()}
    new_key = np.append(True, rows["key"][1:] != rows["key"][:-1])[:len(order)]
    return rows, new_key, new_key | np.append(True, rows["name"][1:] != rows["name"][:-1])[:len(order)]


def packed(rows: dict[str, np.ndarray], kind: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows as one line per bucket and kind. Candidates go by their key; what is
    settled goes by its document."""
    bucket = (np.where(kind == CANDIDATE, rows["key"], mixed(rows["row"].astype(np.uint64)).view(np.int64)) % buckets) * 4 + kind
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(order)) if len(order) else np.zeros(1, int)
    lines = {name: [] for name in ("bucket", "kind", "key", "name", "ref", "start", "count", "doc", "row")}
    for begin, end in zip(cuts[:-1], cuts[1:]):
        here = order[begin:end]
        _, one, ref = np.unique(rows["row"][here], return_index=True, return_inverse=True)
        lines["bucket"].append(bucket[begin] // 4)
        lines["kind"].append(bucket[begin] % 4)
        for name in ("key", "name"):
            lines[name].append(rows[name][here] if bucket[begin] % 4 == CANDIDATE else [])
        lines["ref"].append(ref)
        lines["start"].append(rows["start"][here])
        lines["count"].append(rows["count"][here])
        for name in ("doc", "row"):
            lines[name].append(rows[name][here[one]])
    kinds = dict(zip(lines, (pa.int32(), pa.int32(), *map(pa.list_, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int8(), pa.int64(), pa.int64())))))
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[name]) for name, values in lines.items()], list(lines))


def compared(found: Iterator[dict[str, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Settles what a task can tell by itself and packs the rest by key.

    Later rows of a name are repeated. Of a key with more than ``CROWD`` names
    all rows are edges, and two stay candidates, to tell other tasks of the key:
    so no key sends more than ``CROWD`` rows per task to the one that joins them.
    """
    def settled(parts: list[dict]) -> pa.RecordBatch:
        rows, new_key, new_name = sorted_groups({name: np.concatenate([part[name] for part in parts]) for name in COLUMNS})
        kind = np.where(new_name, CANDIDATE, REPEATED)
        group = np.cumsum(new_key) - 1
        names = np.bincount(group, new_name)
        if (crowded := names[group] > CROWD).any():
            nth = np.cumsum(new_name) - np.repeat(np.cumsum(names) - names, np.bincount(group)).astype(int)
            more = {name: values[crowded & new_name & (nth <= 2)] for name, values in rows.items()}
            kind[crowded & new_name] = EDGE
            rows = {name: np.append(values, more[name]) for name, values in rows.items()}
            kind = np.append(kind, np.full(len(more["key"]), CANDIDATE))
        return packed(rows, kind, buckets)

    parts, held = [], 0
    for part in found:
        parts.append(part)
        held += len(part["key"])
        if held >= GATHERED:
            yield settled(parts)
            parts, held = [], 0
    if held:
        yield settled(parts)


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """row, start, count and edge of all repeated strings and edges, from lines
    sorted by bucket."""
    def told(rows: dict[str, np.ndarray], edge: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows["row"]), pa.array(rows["start"].astype(np.int64)),
                                           pa.array(rows["count"].astype(np.int64)), pa.array(edge)], ["row", "start", "count", "edge"])

    def joined_up(parts: list[dict]) -> pa.RecordBatch:
        rows, new_key, new_name = sorted_groups({name: np.concatenate([part[name] for part in parts]) for name in COLUMNS})
        group = np.cumsum(new_key) - 1
        edge = new_name & (np.bincount(group, new_name)[group] > 1)
        kept = edge | ~new_name
        return told({name: values[kept] for name, values in rows.items()}, edge[kept])

    bucket, parts = None, []
    for batch in batches:
        for n in range(len(batch)):
            line = {name: batch.column(name)[n] for name in batch.schema.names}
            values = {name: line[name].values.to_numpy(zero_copy_only=False) for name in ("ref", *COLUMNS)}
            for name in ("doc", "row"):
                values[name] = values[name][values["ref"]]
            if line["kind"].as_py() != CANDIDATE:
                yield told(values, np.full(len(values["row"]), line["kind"].as_py() == EDGE))
                continue
            if line["bucket"].as_py() != bucket and parts:
                yield joined_up(parts)
                parts = []
            bucket = line["bucket"].as_py()
            parts.append(values)
    if parts:
        yield joined_up(parts)


def later_strings(lines: DataFrame) -> DataFrame:
    return (lines.repartition("bucket").sortWithinPartitions("bucket", "kind")
            .mapInArrow(merged, "row long, start long, count long, edge boolean"))


def repeated_starts(docs: DataFrame) -> DataFrame:
    """row, start and count: runs of starts of strings that begin earlier too,
    in documents of row, doc_id and text."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compared((part for batch in batches for part in parsed(batch)), buckets)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compared((part for batch in batches for part in spelled(batch)), buckets)

    told = written(later_strings(docs.mapInArrow(parse, GROUPED)), "phrases")
    edges = told.where("edge").groupBy("row").agg(F.collect_set(F.expr(PACKED_RUN)).alias("edges"))
    spelled_out = docs.join(edges, "row").select("row", "doc_id", "text", "edges").mapInArrow(spell_out, GROUPED)
    return (told.where("not edge").union(later_strings(spelled_out).where("not edge"))).select("row", "start", "count")


def removed_spans(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes that repeated strings cover begin and end, as maximal
    runs of bytes, from packed runs of starts."""
    start, count = np.divmod(np.sort(runs), RUN_STEP)
    upto = np.maximum.accumulate(start + count + MATCH - 1)
    apart = np.flatnonzero(start[1:] > upto[:-1])
    return start[np.append(0, apart + 1)], upto[np.append(apart, len(upto) - 1)]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256,
    and ``spans``, the removed runs of bytes as start and end.

    A byte goes if a string of 100 bytes covers it that also starts in a
    document of smaller doc_id or earlier in the same one. Strings are judged on
    the texts as given and never cross documents. A null text is empty; a null
    doc_id comes last; of rows that share a doc_id, one counts as the earlier.
    ``docs`` must be a stored table, as its rows are numbered on each read.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, spans = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                text, kept, at = content(text), hashlib.sha256(), 0
                begins, ends = removed_spans(starts.values.to_numpy()) if starts.is_valid else (NONE, NONE)
                for begin, end in zip(begins.tolist(), ends.tolist()):
                    kept.update(text[at:begin])
                    at = end
                kept.update(text[at:])
                sizes.append((len(text), int((ends - begins).sum()), len(begins)))
                digests.append(kept.hexdigest())
                spans.append((begins, ends))
            n_bytes, n_removed, n_spans = np.array(sizes, np.int64).reshape(-1, 3).T
            places = [np.concatenate([NONE, *(span[side] for span in spans)]) for side in (0, 1)]
            listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_spans)), pa.int32()),
                                              pa.StructArray.from_arrays([pa.array(place) for place in places], ["start", "end"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_bytes, n_removed, n_spans)), pa.array(digests, pa.string()), listed],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    docs = numbered(docs.select("doc_id", "text"))[0].select("row", "doc_id", "text")
    starts = repeated_starts(docs).groupBy("row").agg(F.collect_list(F.expr(PACKED_RUN)).alias("starts"))
    return (docs.join(starts, "row", "left").select("doc_id", "text", "starts")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                "spans array<struct<start: long, end: long>>"))


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    return remove_repeats(read(spark, source_dir, "documents")).drop("spans")
