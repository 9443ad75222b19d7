"""Encodes texts with the merges of a byte-pair tokenizer, and decodes them.

The merges are compiled into a deterministic automaton over tokens. It starts
with one state per symbol, from which every symbol may follow. Each merge, in
the order of the file, puts in a gadget: after its left part its right part may
no longer follow, and the merged token takes their place, entered where the left
part was and left where the right part was. What remains is the one way that the
merges would cut a word. So a word of any length is encoded in one pass over
table entries, and decoding emits the labels of the tokens' arcs.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.tables import read

VOCABULARY = "word_bpe_49k.json"
# A worker remembers the tokens of about so many pieces of text and words, if they
# are no longer than this.
REMEMBERED = 300_000
LONGEST = 64
ROWS = 500


class Automaton(NamedTuple):
    """``inner`` and ``last`` hold the ids of tokens by their text, the latter
    those that end a word, and -1 for texts that only begin one. Bit
    ``state[id]`` of row ``entry[id]`` in ``closed`` tells that a token can't
    follow; the last state is that before a word."""
    inner: dict[str, int]
    last: dict[str, int]
    labels: dict[int, str]
    state: list[int]
    entry: list[int]
    closed: bytes
    longest: int
    special: dict[str, int]
    rest: str


@lru_cache(maxsize=2)
def compiled(path: str) -> Automaton:
    """The automaton of a tokenizer file. Its size is bounded by the vocabulary."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, special = settings["model"], settings["added_tokens"]
    if model["type"] != "BPE" or any(model.get(name) for name in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
        raise ValueError(f"{path}: only plain merges are supported")
    if any(token[name] for token in special for name in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError(f"{path}: only added tokens that are matched as they stand are supported")
    suffix, ids = model.get("end_of_word_suffix") or "", model["vocab"]
    merges = [tuple(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
    made = {left + right for left, right in merges}
    tokens = [token for token in ids if token not in made] + [left + right for left, right in merges]
    number = {token: n for n, token in enumerate(tokens)}
    if len(number) != len(tokens):
        raise ValueError(f"{path}: two merges make the same token")
    ends = [bool(suffix) and token.endswith(suffix) for token in tokens]
    # Rows of ``closed`` are the tokens that may be followed by others, packed
    # bits along the first axis the tokens that can't follow them.
    row = np.cumsum(~np.array(ends)) - 1
    closed = np.zeros((-(-len(tokens) // 8), row[-1] + 2), np.uint8)
    for merged, (left, right) in enumerate(merges, len(tokens) - len(merges)):
        left, right = number[left], number[right]
        if max(left, right) >= merged:
            raise ValueError(f"{path}: a merge uses a token before it is made")
        if closed[right >> 3, row[left]] >> (right & 7) & 1:
            # Its parts never meet, so nothing leads to the merged token.
            closed[merged >> 3] |= 1 << (merged & 7)
            continue
        if not ends[merged]:
            closed[:, row[merged]] = closed[:, row[right]]
        closed[right >> 3, row[left]] |= 1 << (right & 7)
        closed[merged >> 3] |= ((closed[left >> 3] >> (left & 7)) & 1) << (merged & 7)
    # Tokens that are left alike share a state, those entered alike a row.
    states, state = np.unique(np.ascontiguousarray(closed.T).view(f"V{len(closed)}")[:, 0], return_inverse=True)
    closed = np.ascontiguousarray(states.view(np.uint8).reshape(len(states), -1).T)
    entries, entry = {}, []
    for n in range(len(tokens)):
        bits = np.packbits((closed[n >> 3] >> (n & 7)) & 1, bitorder="little").tobytes()
        entry.append(entries.setdefault(bits, len(entries)))
    inner = {token: ids[token] for token, end in zip(tokens, ends) if not end}
    last = {token[:len(token) - len(suffix)]: ids[token] for token, end in zip(tokens, ends) if end} if suffix else inner
    size = max(ids.values()) + 1
    by_id = np.zeros((2, size + 1), np.int64)
    for n, token in enumerate(tokens):
        by_id[:, ids[token]] = state[row[n]], entry[n]
    by_id[0, size] = state[-1]
    return Automaton(
        inner, last, {n: token for token, n in ids.items()} | {token["id"]: token["content"] for token in special}, by_id[0].tolist(),
        (by_id[1] * -(-len(states) // 8)).tolist(), b"".join(entries), max(map(len, tokens)), {token["content"]: token["id"] for token in special},
        json.dumps(settings | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}, "truncation": None, "padding": None}))


def word_tokens(word: str, automaton: Automaton) -> list[int]:
    """The tokens of a word that the text was split into, whose letters stand
    for bytes. Longer tokens are tried first. Each beginning of a word has one
    way to be cut, so a place that led to no end needn't be tried again."""
    inner, last, _, state, entry, closed, longest, *_ = automaton
    size, found, begins, dead = len(word), [], [], set()
    # The last state is that before a word.
    at, end, now = 0, min(len(word), longest), state[-1]
    while at < size:
        byte, bit = now >> 3, 1 << (now & 7)
        for end in range(end, at, -1):
            token = (last if end == size else inner).get(word[at:end])
            if token is not None and not closed[entry[token] + byte] & bit and end not in dead:
                found.append(token)
                begins.append(at)
                at, end, now = end, min(size, end + longest), state[token]
                break
        else:
            dead.add(at)
            found.pop()
            at, end = begins.pop(), at - 1
            now = state[found[-1]] if found else state[-1]
    return found


# The encoder of a worker process, kept for its next tasks.
ENCODERS: dict[str, Encoder] = {}


class Encoder(dict):
    """Token ids by piece of text, for pieces between spaces and line ends; no
    rule of a tokenizer reaches across these."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton, self.splitter = automaton, Tokenizer.from_str(automaton.rest)
        self.words: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}
        self.special = re.compile("|".join(map(re.escape, sorted(automaton.special, key=len, reverse=True))) or r"(?!)")

    def word(self, word: str) -> list[int]:
        found = self.words.get(word)
        if found is None:
            found = word_tokens(word, self.automaton)
            if len(word) <= LONGEST:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = found
        return found

    def plain(self, text: str) -> list[int]:
        if self.splitter.normalizer:
            text = self.splitter.normalizer.normalize_str(text)
        words = self.splitter.pre_tokenizer.pre_tokenize_str(text)
        return self.word(words[0][0]) if len(words) == 1 else [token for word, _ in words for token in self.word(word)]

    def __missing__(self, piece: str) -> list[int]:
        found = self.older.get(piece)
        if found is not None:
            pass
        elif self.special.search(piece):
            found, at = [], 0
            for token in self.special.finditer(piece):
                found += [*self.plain(piece[at:token.start()]), self.automaton.special[token[0]]]
                at = token.end()
            found += self.plain(piece[at:])
        else:
            found = self.plain(piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                # Pieces met again stay; the others go with the next change.
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found

    def tokens(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, text.replace("\n", " ").split(" "))))


def encoder_of(name: str, automaton: Broadcast) -> Encoder:
    """The worker's encoder by that name. What it remembers serves later tasks."""
    if name not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[name] = Encoder(automaton.value)
    return ENCODERS[name]


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: doc_id and token_ids, by the tokenizer file at
    ``path`` on the driver, which adds no tokens of its own.

    The strings of special tokens become these where a text holds them. A null
    or empty text has no tokens. Repeated rows stay; other columns are ignored.
    An empty table gives an empty result.
    """
    automaton, name = docs.sparkSession.sparkContext.broadcast(compiled(path)), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(name, automaton)
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                found = [np.array(encoder.tokens(text.as_py() or ""), np.int32) for text in part.column("text")]
                ends = np.cumsum([0, *map(len, found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """``tokens`` (doc_id, token_ids) with ``text``, what the ids stand for.
    Special tokens stay. Without a decoder in the file, tokens are joined by
    spaces. A null list gives an empty text; an unknown id stands for nothing."""
    automaton = tokens.sparkSession.sparkContext.broadcast(compiled(path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, decoder = automaton.value.labels, Tokenizer.from_str(automaton.value.rest).decoder
        join = decoder.decode if decoder else " ".join

        def text_of(tokens: list[int]) -> str:
            try:
                return join(list(map(labels.__getitem__, tokens)))
            except KeyError:
                return join([labels[token] for token in tokens if token in labels])

        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                ids = part.column("token_ids")
                tokens, ends = ids.flatten().to_numpy().tolist(), np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).tolist()
                texts = [text_of(tokens[start:end]) for start, end in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("token_ids"), pa.array(texts, pa.string())],
                                                 ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, text string")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text
    that they decode to. The tokenizer's folder is by default that named by
    TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = decoded(encoded(read(spark, source_dir, "documents"), path), path)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
