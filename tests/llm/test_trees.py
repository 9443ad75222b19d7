"""Manifests and conversation tries against plain versions. All rows are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from marketlens.llm import conversation_trie, manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, Place string, `a.b` int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_proofs_lead_to_the_root(stored):
    random.seed(4)
    sizes = {None: 1, "": 2, "a": 300, "b": 16, "é": 17, "z": 1, **{f"s{n}": 1 for n in range(15)}}
    rows = [(n, source, random.choice([None, "en"]), random.choice([None, 3]), random.choice([None, "", "Té x", "y" * 9]), "p", n)
            for n, source in enumerate(random.sample([s for s, k in sizes.items() for _ in range(k)], sum(sizes.values())))]
    rows += [(None, "b", None, None, None, None, None)] * 2
    leaf = lambda row: sha("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))

    def tree(nodes):
        paths = [[n] for n in range(len(nodes))]
        proofs, at = [""] * len(nodes), list(range(len(nodes)))
        while len(nodes) > 1:
            for n in range(len(paths)):
                run = at[n] // 16 * 16
                proofs[n] += "".join(nodes[run:at[n]] + nodes[at[n] + 1:run + 16])
                at[n] //= 16
            nodes = [sha("".join(nodes[n:n + 16])) for n in range(0, len(nodes), 16)]
        return nodes[0], proofs

    sources = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    members = {name: sorted((row for row in rows if row[1] == name), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))) for name in sources}
    trees = {name: tree([leaf(row) for row in members[name]]) for name in sources}
    root, upper = tree([trees[name][0] for name in sources])
    expected = sorted((str(row[0]), leaf(row), trees[name][0], root, sha(proof + above))
                      for name, above in zip(sources, upper) for row, proof in zip(members[name], trees[name][1]))
    found = manifest.with_manifest(stored(rows, DOCS))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "Place", "a.b"]
    checked = found.select("*", manifest.proof_digest(F.col("proof")).alias("digest"), manifest.folded(F.col("leaf"), F.col("proof")).alias("end"),
                           manifest.folded(F.sha2("leaf", 256), F.col("proof")).alias("changed")).collect()
    assert sorted((str(row.doc_id), row.leaf, row.subroot, row.root, row.digest) for row in checked) == expected
    assert all(row.end == row.root != row.changed and row["a.b"] == row.doc_id for row in checked)
    assert manifest.with_manifest(stored([], DOCS, "none")).count() == 0


def test_openings_match_a_plain_trie(stored):
    random.seed(6)
    turns, silent = [], [500, 3]
    for conv in range(60):
        for n in range(random.choice([1, 2, 3, 9, 14])):
            turns.append((conv * 3, n, "user" if n % 2 == 0 else None, random.choice(["hi", "hi", "hello you", None])))
    turns += [(3 * 4096, None, "user", "late"), (3 * 4096, 0, "user", "hi"), (None, 0, "user", "of no conversation"), (9, 2, "user", "twice"), (9, 2, "user", "twice")]
    talks = {conv: [] for conv in silent}
    for conv, number, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((number is not None, number or 0, role or "", hashlib.md5(f"{len(role or '')}:{role or ''}{text or ''}".encode()).digest(), text or ""))
    talks = {conv: [(turn[2], turn[4]) for turn in sorted(said)] for conv, said in talks.items()}
    members = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    expected = set()
    for opening, convs in members.items():
        below = [other for other in members if other[:len(opening)] == opening]
        childless = [other for other in below if not any(len(more) == len(other) + 1 and more[:-1] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ended = ",".join(str(conv) for conv in sorted(convs) if len(talks[conv]) == len(opening))
        expected.add((min(convs), len(opening), min(members[opening[:-1]]) if opening else None, len(convs),
                      sum(len(other) == len(opening) + 1 for other in below), len(childless), saved, sha(ended)))
    schema = "conv_id long, turn long, role string, text string"
    found = conversation_trie.prefix_nodes(stored(turns, schema), stored([(conv,) for conv in silent], "conv_id long", "silent")).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert conversation_trie.prefix_nodes(stored([], schema, "none")).count() == 0
