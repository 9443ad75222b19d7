"""Merkle manifest of a dataset, with a proof for every row.

Digests travel up the tree by time-forward processing. Nodes are labelled by
level and place, and each sends its digest to its parent's label. The queue that
delivers them in label order is a sorted shuffle, on disk where it outgrows
memory. A reversed sweep then hands every node's proof on to its children, down
to the leaves. Whoever holds the root can check one row without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import in_order, read, unused_name, written

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """The leaf of a row. Each field is written as its length in UTF-8 bytes, a
    colon and its value, or ``-`` if null, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (tree, place, digest, left and others), lowest
    first, and the digest at each tree's top.

    ``left`` counts the nodes of the tree on the level. Every row of a level is
    a node with its up to ``FANOUT`` children; trees with one node left are done.
    """
    most = nodes.agg(F.max("left")).first()[0] or 0
    levels, tops = [], [nodes.where("left = 1").select("tree", "digest")]
    while most > 1:
        children = F.array_sort(F.collect_list(F.struct("place", *(name for name in nodes.columns if name not in {"tree", "place", "left"}))))
        level = (nodes.where("left > 1").withColumn("parent", F.floor(F.col("place") / FANOUT))
                 .groupBy("tree", "parent").agg(children.alias("children"), F.ceil(F.first("left") / FANOUT).alias("left"))
                 .select("tree", F.col("parent").alias("place"), "left", "children",
                         digest(F.array_join(F.col("children.digest"), "")).alias("digest")))
        levels.append(written(level, "manifest-level"))
        nodes = levels[-1].drop("children")
        tops.append(nodes.where("left = 1").select("tree", "digest"))
        most = -(-most // FANOUT)
    found = tops[0]
    for top in tops[1:]:
        found = found.union(top)
    return levels, written(found, "manifest-tops")


def with_proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with their proofs and the other columns of ``tops`` (tree,
    proof and others). A proof lists, from the bottom up, the digests that stand
    before and after the node's own in its run."""
    carried = [name for name in tops.columns if name != "tree"]
    above = None
    for level in reversed(levels):
        found = level.where("left = 1").join(tops, "tree").select("tree", "children", *carried)
        if above is not None:
            lower = level.where("left > 1").join(above, ["tree", "place"])
            found = found.union(lower.select("tree", "children", *carried))
        beside = [F.array_join(F.transform(F.filter("children", side), lambda child: child["digest"]), "")
                  for side in (lambda child: child["place"] < F.col("child.place"), lambda child: child["place"] > F.col("child.place"))]
        step = F.array(F.struct(beside[0].alias("before"), beside[1].alias("after")))
        above = found.withColumn("child", F.explode("children")).select(
            "tree", "child.*", *(F.concat(step, "proof").alias(name) if name == "proof" else name for name in carried))
    alone = nodes.where("left = 1").drop("left").join(tops, "tree")
    return alone if above is None else above.unionByName(alone)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda below, run: digest(run["before"], below, run["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the bottom up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""))


def with_manifest(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root and proof. Columns that
    are neither named so nor part of the leaf are passed on.

    Each source has a tree of its documents in the order of doc_id, null first;
    rows with the same doc_id are ordered by their leaves. ``FANOUT`` neighbours
    have one parent, and a lone document is its source's subroot. The sources'
    subroots, null first, are the leaves of the tree that ends in the root. So
    any change of a row changes the root. Repeated rows are leaves of their
    own. An empty table gives an empty result. ``proof`` leads from the leaf to
    the root; see ``folded``.
    """
    others = [name for name in docs.columns if name.lower() not in {*FIELDS, "leaf", "subroot", "root", "proof"}]
    passed = unused_name(docs, "passed")
    leaves = written(docs.select(
        # An own name for null, which stands first.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", row_digest(*map(F.col, FIELDS)).alias("digest"),
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{name}`") for name in others)).alias(passed), F.lit(1).cast("long").alias("one")), "manifest-leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("left"))
    nodes = written(in_order(leaves, "tree", ["doc_id", "digest"], ["one"]).withColumnRenamed("before_one", "place")
                    .drop("one").join(sizes, "tree"), "manifest-leaves")
    levels, subroots = grown(nodes)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest", F.lit(1).cast("long").alias("one"))
    placed = written(in_order(sources, "tree", ["source_tree"], ["one"]).withColumnRenamed("before_one", "place").drop("one")
                     .withColumn("left", F.lit(subroots.count())), "manifest-sources")
    upper, root = grown(placed)
    root = root.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    tops = with_proofs(placed, upper, root).select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = with_proofs(nodes, levels, written(tops, "manifest-subroots"))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof",
                        *(F.col(passed).getField(name).alias(name) for name in others))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document."""
    return with_manifest(read(spark, source_dir, "documents"))
