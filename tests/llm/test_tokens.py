"""The compiled merges against the tokenizers library. All texts are made up."""

import hashlib
import json
import os
import random

from tokenizers import Tokenizer

from marketlens.llm import tokens

ODD_TEXTS = [None, "", " \n\t", "I'LL say: don't!", "a" * 5000, "<|endoftext|>x<|startoftext|>", "</w> a</w>", "Straße ΟΔΟΣ é é ﬁ ½ 12३",
             "日本語 한국어 👍🏽​﻿", "\x1c\x85 x", " ̈x", "".join(map(chr, range(32, 0x3000)))]


def made_up_file(folder):
    """Merges that meet themselves and each other: aaaa, abab."""
    merges = [("a", "a"), ("a", "b</w>"), ("aa", "a"), ("b", "a"), ("aa", "aa"), ("ba", "b</w>"), ("b", "b"), ("aaa", "ba")]
    vocabulary = ["a", "b", "a</w>", "b</w>", *("".join(merge) for merge in merges)]
    model = {"type": "BPE", "vocab": {token: n for n, token in enumerate(vocabulary)}, "merges": merges, "end_of_word_suffix": "</w>"}
    path = str(folder / "made-up.json")
    with open(path, "w") as file:
        json.dump({"version": "1.0", "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}, "model": model}, file)
    return path


def test_tokens_are_those_of_the_library(tmp_path):
    random.seed(9)
    texts = ["".join(random.choices("aab ", k=random.randint(0, 14))) for _ in range(3000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    signs = "".join(filter(None, ODD_TEXTS[3:10])) + "the ing\n\t  "
    words = ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(3000)]
    for file, cases in ((made_up_file(tmp_path), texts), (path, [text or "" for text in ODD_TEXTS] + words)):
        library, encoder = Tokenizer.from_file(file), tokens.Encoder(tokens.compiled(file))
        for text in cases:
            assert encoder.tokens(text) == library.encode(text, add_special_tokens=False).ids, text


def test_documents_are_encoded_and_decoded_whole(spark, stored, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "ROWS", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    library, schema = Tokenizer.from_file(path), "doc_id long, text string, token_ids string"
    docs = stored([*((n, text, "x") for n, text in enumerate(ODD_TEXTS)), (0, "again", None), (None, "no id", None)], schema, "documents.parquet")
    ids = {text: library.encode(text or "", add_special_tokens=False).ids for text, in docs.select("text").collect()}
    found = tokens.decoded(tokens.encoded(docs, path), path).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(key, found)) == sorted(
        key((row.doc_id, ids[row.text], library.decode(ids[row.text], skip_special_tokens=False))) for row in docs.collect())
    odd = spark.createDataFrame([(1, [320, 999_999, 49407]), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    assert {row.doc_id: row.text for row in tokens.decoded(odd, path).collect()} == {1: library.decode([320, 49407], skip_special_tokens=False), 2: "", 3: ""}
    digests = tokens.document_tokens(spark, str(tmp_path))
    assert {(row.n_tokens, row.ids_sha256) for row in digests.collect()} == {
        (len(found), hashlib.sha256(" ".join(map(str, found)).encode()).hexdigest()) for found in ids.values()}
    assert tokens.encoded(stored([], schema, "none"), path).count() == 0
