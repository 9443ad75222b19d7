"""A quality classifier that reads documents passage by passage.

Labels are known per document only. Every passage is encoded, gated attention
learns which passages speak for the label, and the document's score comes from
the weighted mean of its passages (attention-based multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from marketlens.llm.hashes import windows
from marketlens.llm.tables import map_batches, read

PASSAGE = 512
# Most labelled documents to fit on, and most bytes of their texts together.
SAMPLE = 6000
SAMPLE_BYTES = 2 ** 25
THRESHOLD = 0.3
FOLDS = 5

# What kind a byte is: the columns of a passage's features count the kinds and
# how they follow each other.
KINDS = 12
KIND_OF = np.full(256, 9, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r",
                                b"\n", b".,;:'\"-()", b"!?", b"|/\\<>{}[]_=", b"#$%&*@+~^")):
    KIND_OF[list(_bytes)] = _kind
KIND_OF[128:192], KIND_OF[192:] = 10, 11
STYLE = KINDS + KINDS * KINDS + 2
# Words are told by their parts: windows of so many bytes, hashed to columns.
GRAM = 6
GRAMS = 256
SLOTS = 2048
FEATURES = STYLE + GRAMS


def encode(text: bytes) -> np.ndarray:
    """One row of features per passage of ``PASSAGE`` bytes; the last takes the
    rest. The first ``STYLE`` columns tell how it is written, the others which
    parts of words it has. An empty text is one passage of zeros."""
    data = np.frombuffer(text, np.uint8)
    count = max(1, len(data) // PASSAGE)
    found = np.zeros((count, FEATURES), np.float32)
    if not len(data):
        return found
    of = np.minimum(np.arange(len(data)) // PASSAGE, count - 1)
    length = np.bincount(of, minlength=count)
    kind = KIND_OF[data].astype(np.int64)
    found[:, :KINDS] = np.bincount(of * KINDS + kind, minlength=count * KINDS).reshape(count, -1)
    pairs = (of[1:] * KINDS + kind[:-1]) * KINDS + kind[1:]
    found[:, KINDS:STYLE - 2] = np.bincount(pairs, minlength=count * KINDS * KINDS).reshape(count, -1)
    grams = (windows(data, GRAM) % np.uint64(GRAMS)).astype(np.int64)
    found[:, STYLE:] = np.bincount(of[:len(grams)] * GRAMS + grams, minlength=count * GRAMS).reshape(count, -1)
    found = np.sqrt(found / length[:, None])
    # How many different windows of 8 bytes a passage has tells repeated words.
    seen = np.zeros(count * SLOTS, bool)
    inner = windows(data, 8)
    seen[of[:len(inner)] * SLOTS + (inner % np.uint64(SLOTS)).astype(np.int64)] = True
    found[:, STYLE - 2] = seen.reshape(count, -1).sum(1) / np.minimum(length, SLOTS)
    found[:, STYLE - 1] = np.minimum(length, PASSAGE) / PASSAGE
    return found


@dataclass
class PassageModel:
    """Gated attention over encoded passages, with a logistic score on top."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for bags of passages, each beginning at one of ``starts``."""
        w, x = self.weights, (passages - self.mean) / self.scale
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ w["encoder"] + w["encoder_bias"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = (content * gate) @ w["attention"]
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[of])
        share /= np.add.reduceat(share, starts)[of]
        pooled = np.add.reduceat(h * share[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
        return {"x": x, "of": of, "h": h, "content": content, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0] + [len(bag) for bag in bags[:-1]])
        return self.forward(np.concatenate(bags), starts)["score"]

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.weights, self.forward(passages, starts)
        error = (s["score"] - labels) / len(labels)
        pooled = error[:, None] * w["score"]
        h = pooled[s["of"]] * s["share"][:, None]
        share = (pooled[s["of"]] * s["h"]).sum(1)
        raw = s["share"] * (share - np.add.reduceat(share * s["share"], starts)[s["of"]])
        gated = raw[:, None] * w["attention"]
        content = gated * s["gate"] * (1 - s["content"] ** 2)
        gate = gated * s["content"] * s["gate"] * (1 - s["gate"])
        h = (h + content @ w["content"].T + gate @ w["gate"].T) * (1 - s["h"] ** 2)
        return {"encoder": s["x"].T @ h, "encoder_bias": h.sum(0), "content": s["h"].T @ content, "gate": s["h"].T @ gate,
                "attention": (s["content"] * s["gate"]).T @ raw, "score": s["pooled"].T @ error, "score_bias": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, epochs: int = 30, batch: int = 64,
        rate: float = 0.004, decay: float = 1e-4, seed: int = 7) -> PassageModel:
    """Fits the model with Adam. Without any bags it scores every text 0.5."""
    random = np.random.default_rng(seed)
    shapes = {"encoder": (FEATURES, width), "encoder_bias": width, "content": (width, width), "gate": (width, width),
              "attention": width, "score": width, "score_bias": ()}
    weights = {name: np.asarray(random.normal(0, 0.1 if name == "encoder" else 0.15, shape) if "bias" not in name else np.zeros(shape))
               for name, shape in shapes.items()}
    if not bags:
        weights["score"] = np.zeros(width)
        return PassageModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    together = np.concatenate(bags)
    # Parts of words are many and each says little, so they start out smaller.
    floor = np.where(np.arange(FEATURES) < STYLE, np.float32(0.02), np.float32(0.08))
    model = PassageModel(together.mean(0), together.std(0) + floor, weights)
    first, second = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            taken = [bags[n] for n in chosen]
            starts = np.cumsum([0] + [len(bag) for bag in taken[:-1]])
            step += 1
            for name, slope in model.gradients(np.concatenate(taken), starts, labels[chosen]).items():
                slope = slope + decay * weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                ahead = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
                weights[name] = weights[name] - rate * (1 - epoch / epochs) * ahead
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit: one in ``FOLDS``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                text_bytes: int = SAMPLE_BYTES) -> PassageModel:
    """Fits the classifier on at most ``sample`` labelled documents, chosen by
    a hash of doc_id among those not held out, with at most ``text_bytes`` of
    text together. Ids with more than a 32nd of that are passed over, so none
    uses it up. The bounds keep the fit on the driver; the texts are encoded by
    the executors. Labels that are null or contradict each other are left out,
    and repeated rows count each. An empty table gives a model that scores every
    text 0.5."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
             .where("quality = highest").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
             .select("doc_id", "quality"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts, marks = batch.columns
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([encode((text.as_py() or "").encode()).astype(np.float16).tobytes() for text in texts],
                                   pa.binary()), marks], ["doc_id", "passages", "quality"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = (docs.select("doc_id", size.alias("size")).join(F.broadcast(known), "doc_id")
             .groupBy("doc_id", "quality").agg(F.sum("size").alias("size")).where(F.col("size") <= text_bytes / 32))
    # At most ``sample`` rows pass through this window.
    chosen = (sizes.withColumn("total", F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("total") <= text_bytes).select("doc_id", "quality"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(encoded, "doc_id long, passages binary, quality int").toPandas())
    rows = rows.sort_values(["doc_id", "passages"])
    bags = [np.frombuffer(passages, np.float16).reshape(-1, FEATURES).astype(np.float32) for passages in rows["passages"]]
    return fit(bags, rows["quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: PassageModel, name: str = "score") -> DataFrame:
    """``docs`` with the score, 0 to 1, of every whole text in column ``name``,
    which replaces one of that name. A null text scores as an empty one."""
    docs = docs.drop(name)
    place = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty(len(batch))
            for begin in range(0, len(batch), 128):
                texts = batch.column(place).slice(begin, 128)
                found[begin:begin + 128] = model.scores([encode((text.as_py() or "").encode()) for text in texts])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    return map_batches(docs, scored, StructField(name, DoubleType()))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document: doc_id, held_out, score, predicted."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_quality(docs, read(spark, source_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
