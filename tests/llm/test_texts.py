"""Operators on documents against brute-force versions. All texts are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (decontamination, mixing, near_duplicates, quality, repeated_text, sharding,
                            syncmers, warc)
from marketlens.llm.tables import numbered, written

DOCS = "doc_id long, text string, source string, Row string, `score.x` string"


def made_up_texts():
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdeé", k=random.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(random.choices(vocabulary, k=n))
    base, passage = say(150), say(40)
    near = [" ".join(w for n, w in enumerate(base.split()) if n % 149 != k) for k in range(1, 6)]
    far = [" ".join(w for n, w in enumerate(base.split()) if n % 30 != k) for k in range(3)]
    texts = [None, "", " \n\t", "one", "One", "a b c", base, base, base.upper(), *near, *far,
             *(f"{say(30)} {passage} {say(20)}" for _ in range(8)), "x" * 700, "ab" * 300, say(6000), *(say(80) for _ in range(10))]
    return texts


@pytest.fixture
def docs(stored):
    texts = made_up_texts()
    rows = [(n * 3 % 41, text, [None, "a", "b", "a", "a"][n % 5], "other", "other") for n, text in enumerate(texts)]
    return stored([*rows, (None, "of no id", "c", None, None)], DOCS)


@pytest.fixture
def no_docs(stored):
    return stored([], DOCS, "none")


def test_numbers_stay_when_files_are_split_anew(spark, docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    tables = [numbered(docs.select("doc_id", "text"))[0], warc.with_roles(pages).select("page_id", "row")]
    found = []
    for parts in ("1", "50"):
        spark.conf.set("spark.sql.files.minPartitionNum", parts)
        try:
            found.append([sorted(map(str, table.select("*").collect())) for table in tables])
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1]
    assert tables[0].select("row").distinct().count() == docs.count()
    unstored = numbered(spark.range(100).repartition(7))[0]
    assert unstored.select("row").distinct().count() == 100


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def test_groups_match_all_pairs(docs, no_docs):
    rows = docs.collect()
    sets = []
    for row in rows:
        words = tokens(row.text)
        sets.append({tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    ids = lambda group: [rows[n].doc_id for n in range(len(rows)) if label[n] == group and rows[n].doc_id is not None]
    expected = {(row.doc_id, len(sets[n]), min(ids(label[n]), default=None)) for n, row in enumerate(rows)}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in got} == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in got)
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({label[n] for n in range(len(rows))})
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_corpus_keeps_one_of_documents_alike_by_four_fifths(spark, stored):
    words = [f"w{n}" for n in range(114)]
    # 90 of the 110 shingles are in both.
    table = stored([(1, " ".join(words[:104])), (2, " ".join(words[10:]))], "doc_id long, text string")
    assert [row.doc_id for row in corpus_pipeline.keep_one_of_each(spark, table, "").collect()] == [1]
    assert near_duplicates.one_per_group(table, 85).count() == 2
    for percent in (80, 85):
        assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.band_count(percent) < 1e-5


def test_large_bucket_meets_in_blocks(stored, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{n}" for n in range(200)]
    rows = [(k, " ".join(w for n, w in enumerate(base) if n != k * 5)) for k in range(30)]
    found = near_duplicates.near_duplicates(stored(rows, "doc_id long, text string")).collect()
    assert {row.component_id for row in found} == {0}


def test_repeated_strings_match_brute_force(docs, no_docs):
    seen, expected = set(), set()
    for row in sorted(docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0)):
        text = (row.text or "").encode()
        gone = np.zeros(len(text), bool)
        for n in range(len(text) - 99):
            if text[n:n + 100] in seen:
                gone[n:n + 100] = True
            seen.add(text[n:n + 100])
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone, [0]]).astype(int)) == 1).sum())
        expected.add((row.doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_text.remove_repeats(docs)
    assert {tuple(row) for row in found.drop("spans").collect()} == expected
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_crowded_triggers_stay_exact(stored, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", 2)
    passage = "the same passage of sixty bytes that stands in all documents"
    rows = [(n, f"{n % 4} before it comes text number {n % 4} of this kind {passage} and {n % 3} follows, number {n % 3}") for n in range(24)]
    test_repeated_strings_match_brute_force(stored(rows, "doc_id long, text string"), stored([], "doc_id long, text string", "none"))


def test_fingerprints_of_edits_and_neighbours(docs, no_docs):
    found = syncmers.compare_with_edits(docs).collect()
    rows = sorted(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect(),
                  key=lambda row: (row.doc_id is None, -(row.doc_id or 0)))
    expected = set()
    for row, following in zip(rows, rows[1:] + rows[:1]):
        half = len(row.text) // 2
        edited = row.text[:len(row.text) - half] + following.text[:half]
        expected.add((row.doc_id, len(row.text), hashlib.sha256(edited.encode()).hexdigest()))
    assert {(row.doc_id, row.n_chars, row.edited_sha256) for row in found} == expected
    assert all(0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 for row in found)
    assert syncmers.compare_with_edits(no_docs).count() == 0


def test_neighbours_meet_across_tasks(spark, stored):
    docs = stored([(n * 7, f"text {n} has {n * n} in it") for n in range(200)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", False)  # keeps one task per range of ids
    try:
        test_fingerprints_of_edits_and_neighbours(docs, docs.where("doc_id < 0"))
        test_fingerprints_of_edits_and_neighbours(docs.where("doc_id = 7"), docs.where("doc_id < 0"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_fingerprints_are_stored_shorter_than_returned(stored, monkeypatch):
    tables = []

    def noted(df, name):
        tables.append(written(df, name))
        return tables[-1]

    monkeypatch.setattr(syncmers, "written", noted)
    random.seed(5)
    texts = [" ".join(str(random.random()) for _ in range(60)) for _ in range(1000)]
    found = syncmers.compare_with_edits(stored(list(enumerate(texts)), "doc_id long, text string")).collect()
    returned = sum(len(row.edited_sha256 + row.fingerprint + row.edited_fingerprint) for row in found)
    on_disk = sum(Path(unquote(urlparse(file).path)).stat().st_size for table in tables for file in table.inputFiles())
    assert returned == 1000 * (64 + 2 * 8 * syncmers.KEPT)
    assert on_disk < 0.65 * returned


def test_anchors_depend_on_their_window_alone():
    text = made_up_texts()[-1].encode()
    at, found = syncmers.anchors(text)
    moved, again = syncmers.anchors(b"something else " + text)
    assert set(zip(at + 15, found)) <= set(zip(moved, again))
    assert len(at) > len(text) / 10
    assert syncmers.likeness(syncmers.fingerprint(text), syncmers.fingerprint(text)) == 1


def test_key_decides_the_shard(spark, docs, no_docs):
    keys = spark.range(20_000)
    shards = keys.select(*(sharding.jump_shard(F.col("id"), n).alias(f"n{n}") for n in (1, 7, 24, 25))).toPandas()
    assert (shards.n1 == 0).all()
    assert set(shards.n24) == set(range(24))
    moved = shards.n24 != shards.n25
    assert (shards.n25[moved] == 24).all() and 0.02 < moved.mean() < 0.06
    assert np.bincount(shards.n24).min() > 0.8 * 20_000 / 24
    placed = sharding.shard_documents(docs).toPandas()
    text = {row.doc_id: row.text or "" for row in docs.where("doc_id is not null").collect()}
    for row in placed[placed.doc_id.notna()].itertuples():
        assert (row.size, row.text_crc32) == (len(text[row.doc_id].encode()) + 8, zlib.crc32(text[row.doc_id].encode()))
    for _, group in placed.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
    assert sharding.shard_documents(no_docs).count() == 0


def test_mix_meets_its_targets(docs, no_docs):
    numbers = numbered(docs.drop("row"))[0]
    taken = mixing.words_taken(numbers, block_words=64).toPandas()
    assert len(taken) == docs.count()
    sizes = {row.doc_id: len(tokens(row.text)) for row in docs.collect()}
    assert all(sizes[None if row.doc_id != row.doc_id else row.doc_id] == row.size for row in taken.itertuples())
    sources = taken.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (abs(sources.taken - sources.target) <= 1).all() and (sources.source_size == sources["size"]).all()
    assert (sources.target <= 2 * sources.source_size).all()
    assert abs(sources.target.sum() - 1.5 * taken["size"].sum()) < 1e-6
    assert (taken.taken <= 2 * taken["size"]).all()
    again = mixing.words_taken(numbers.repartition(7), block_words=64).toPandas()
    assert sorted(zip(again.row, again.taken)) == sorted(zip(taken.row, taken.taken))
    assert mixing.mixed_documents(docs).columns == near_duplicates.one_per_group(docs).columns == docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_slots_keep_every_stretch_near_the_shares(stored):
    rows = [("=a", "a", 70_000, 5.0, 70_000.0), ("=b", "b", 20_000, 2.0, 20_000.0), ("=c", "c", 10_000, 1.0, 10_000.0)]
    targets = stored(rows, "key string, source string, source_size long, weight double, target double")
    slots = mixing.slot_schedule(targets, 100).toPandas().sort_values("slot")
    share = (slots.key == "=a").cumsum() / np.arange(1, len(slots) + 1)
    assert (abs(share[100:] - 0.7) < 0.05).all() and not slots.slot.duplicated().any()


def test_mixed_documents_follow_the_schedule(stored, tmp_path):
    random.seed(6)
    rows = [(n, "abc"[min(n % 10 // 6, 1) + (n % 10 == 9)], " ".join(["word"] * random.randint(30, 70))) for n in range(4000)]
    docs = stored(rows, "doc_id long, source string, text string")
    taken = {row.doc_id: row for row in mixing.words_taken(numbered(docs)[0], block_words=200).collect()}
    assert all((row.taken > 0) == (row.first_slot is not None) for row in taken.values())
    mixing.mixed_documents(docs, block_words=200).write.parquet(str(tmp_path / "mixed"))
    mixed = [row for file in sorted((tmp_path / "mixed").glob("*.parquet")) for row in pq.read_table(file).to_pylist()]
    copies = Counter(row["doc_id"] for row in mixed)
    assert all(abs(copies[n] - row.taken / row.size) <= 0.5 for n, row in taken.items())
    first_met = [taken[n].first_slot for n in dict.fromkeys(row["doc_id"] for row in mixed)]
    assert sum(one > two for one, two in zip(first_met, first_met[1:])) < len(first_met) / 50
    share = lambda part: np.array([sum(row["source"] == name for row in part) for name in "abc"]) / len(part)
    for begin in range(0, len(mixed) - 500, 500):
        assert (abs(share(mixed[begin:begin + 500]) - share(mixed)) < 0.06).all()


def test_leaks_are_whole_items(stored, docs, no_docs):
    items = [(1, "which of the rivers runs north\nthe long one"), (2, "name two green things, one of them alive"),
             (3, "and why is that so\nYes"), (4, None), (5, "")]
    texts = [f"before {items[0][1]} after", "which of the rivers runs north is not asked here", items[1][1].upper() + "!!",
             "long " * 300 + items[2][1] + ". " + "tail " * 200, None, "", "the long one runs"]
    benchmark = stored(items, "item_id long, text string", "items")
    table = stored([(n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, item_id string", "leaky")
    for index_bytes in (2 ** 20, 40):
        found = decontamination.find_leaks(table, benchmark, index_bytes)
        assert {(row.doc_id, row.item_id) for row in found.collect()} == {(0, 1), (2, 2), (3, 3)}
        clean = decontamination.without_leaks(table, benchmark, index_bytes)
        assert {row.doc_id for row in clean.collect()} == {1, 4, 5, 6} and clean.columns == table.columns
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_scores_match_plain_bm25(stored):
    random.seed(9)
    say = lambda n: [f"w{min(random.randrange(1, 60), random.randrange(1, 60))}" for _ in range(n)]
    items = [(n, " ".join(say(random.randint(3, 9))) + "\n" + " ".join(say(2))) for n in range(60)]
    items += [(None, items[3][1]), (3, items[3][1])]
    texts = [" ".join(say(10) + (items[n][1].split() if n % 2 else []) + say(10)) for n in range(60)]
    split = [tokens(text) for _, text in items]
    mean, having = np.mean([len(words) for words in split]), Counter(word for words in split for word in set(words))

    def weights(words):
        return {word: np.log(1 + (len(split) - having[word] + 0.5) / (having[word] + 0.5)) * words.count(word) * 2.2
                / (words.count(word) + 1.2 * (0.25 + 0.75 * len(words) / mean)) for word in set(words)}

    def runs(words):
        return list(zip(words, words[1:], words[2:]))

    expected = []
    for n, text in enumerate(texts):
        for (item_id, item), words in zip(items, split):
            weigh, here, border = weights(words), set(runs(tokens(text))), len(words) - 4
            score = sum(weight for word, weight in weigh.items() if word in tokens(text)) / sum(weigh.values())
            parts = [set(runs(words)[:border]), set(runs(words)[border:])]
            if score >= 0.6 and all(len(part & here) >= 0.8 * len(part) for part in parts):
                expected.append((n, -1 if item_id is None else item_id, round(score, 6)))
    table, benchmark = stored(list(enumerate(texts)), "doc_id long, text string"), stored(items, "item_id long, text string", "items")
    for index_bytes in (2 ** 20, 300):
        found = decontamination.find_leaks(table, benchmark, index_bytes).collect()
        assert sorted((row.doc_id, -1 if row.item_id is None else row.item_id, round(row.score, 6)) for row in found) == sorted(expected)
    assert len(expected) >= 30


def test_quality_of_held_out_documents(stored, docs, no_docs):
    random.seed(5)
    say = lambda n: " ".join("".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(n))
    texts = [say(random.randint(20, 400)) if n % 3 else " ".join(["BUY!!"] * random.randint(20, 400)) for n in range(300)]
    table = stored([*enumerate(texts), (None, None), (900, "")], "doc_id long, text string", "texts")
    labels = stored([*((n, int(n % 3 > 0)) for n in range(300)), (None, 1), (900, None), (5, 0)], "doc_id long, quality int", "labels")
    scored = quality.with_quality(table, quality.fit_quality(table, labels)).withColumn("held_out", quality.held_out(F.col("doc_id")))
    rows = scored.where("held_out and doc_id < 300").collect()
    right = [(row.score >= quality.THRESHOLD) == (row.doc_id % 3 > 0) for row in rows]
    assert len(rows) > 30 and sum(right) > 0.95 * len(rows)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert {row.held_out for row in scored.where("doc_id = 3").collect()} == {zlib.crc32(b"3") % 5 == 0}
    model = quality.fit_quality(no_docs, labels)
    assert quality.with_quality(docs, model).columns == [*docs.columns, "score"]
    assert quality.with_quality(docs, model).count() == docs.count()
    assert {row.score for row in quality.with_quality(table, model).collect()} == {0.5}


def test_quality_goes_by_words(stored):
    random.seed(4)
    study = "cells protein sample measure theory result method energy клетки белок опыт метод теория энергия".split()
    advert = "offer cheaper bargain deliver coupon luxury saving winner скидка товар акция купон выгода подарок".split()
    rows = []
    for n in range(500):
        subject, script = (study, advert)[n % 2], n // 2 % 2
        said = random.choices(subject[8:] if script else subject[:8], k=random.randint(30, 200))
        rows.append((n, " ".join(said) + "."))
    table = stored(rows, "doc_id long, text string")
    labels = stored([(n, 1 - n % 2) for n in range(500)], "doc_id long, quality int", "labels")
    apart = quality.with_quality(table, quality.fit_quality(table, labels)).where(quality.held_out(F.col("doc_id"))).collect()
    assert len(apart) > 60 and sum((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in apart) > 0.95 * len(apart)
    bounded = quality.fit_quality(table, labels, text_bytes=0)
    assert {row.score for row in quality.with_quality(table, bounded).collect()} == {0.5}


def test_placed_rows_follow_the_size_of_a_group(stored, monkeypatch):
    placed = []
    confirm = near_duplicates.confirmed_links

    def counted(rows, *rest):
        placed.append(rows.count())
        return confirm(rows, *rest)

    monkeypatch.setattr(near_duplicates, "confirmed_links", counted)
    random.seed(8)
    base, totals = [f"w{n}" for n in range(300)], []
    for size in (500, 2000):
        placed.clear()
        rows = [(k, " ".join(f"x{k}" if n in changed else word for n, word in enumerate(base)))
                for k in range(size) for changed in [random.sample(range(300), 3)]]
        found = near_duplicates.near_duplicates(stored(rows, "doc_id long, text string", f"copies{size}"), 80).collect()
        assert {row.component_id for row in found} == {0}
        totals.append(sum(placed))
    assert totals[1] < 6 * totals[0]
