"""The manifest against trees built in memory."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageflow.llm import manifest as m


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and the siblings of every leaf on its way up."""
    proofs, above, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(above):
            first = at // 8 * 8
            proofs[i] += nodes[first:at] + nodes[at + 1 : first + 8]
            above[i] = at // 8
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def field(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


@pytest.mark.parametrize("height", range(6))
def test_every_node_has_its_own_address(height):
    used = np.concatenate([m.address(height, depth, np.arange(m.ARITY**depth)) for depth in range(height + 1)])
    assert sorted(used.tolist()) == list(range(m.size(height)))


def test_subtrees_lie_together():
    under_one = [m.address(4, depth, np.arange(8 ** (depth - 2))) for depth in (2, 3, 4)]
    assert np.ptp(np.concatenate(under_one)) == m.size(2) - 1


@pytest.mark.parametrize("block_height", [4, 1])
def test_roots_and_proofs_equal_trees_in_memory(spark, monkeypatch, block_height):
    monkeypatch.setattr(m, "BLOCK_HEIGHT", block_height)
    monkeypatch.setattr(m, "BLOCK_LEAVES", 8**block_height)
    sizes = {None: 9, "": 1, "de": 64, "en": 700, "é": 65, "one": 1, "zz": 8}
    rows = [(i * 7 % 4096, lang, None if i % 5 == 0 else f"Text é {i}", "root") for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rows += [(None, "de", None, "x"), (3, "de", "again", "x"), (3, "de", "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, subroot string").withColumn("leaf", m.digest(F.col("doc_id"), F.col("text")))
    proved = m.manifest(docs, "leaf", "lang", "doc_id")
    proved = proved.select("*", m.proof_text(F.col("proof")).alias("siblings"), m.fold(F.col("leaf"), F.col("proof")).alias("folded"))
    found = sorted((str(r.lang), r.leaf, r.subroot, r.root, r.siblings, r.folded) for r in proved.collect())

    trees = {}
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = [(i is not None, i or 0, h(field(i), field(t))) for i, k, t, _ in rows if k == lang]
        leaves = [leaf for *_, leaf in sorted(own)]
        trees[lang] = leaves, *tree(leaves)
    root, last = tree([subroot for _, subroot, _ in trees.values()])
    expected = [
        (str(lang), leaf, subroot, root, "".join(proof + above), root)
        for (lang, (leaves, subroot, proofs)), above in zip(trees.items(), last)
        for leaf, proof in zip(leaves, proofs)
    ]
    assert found == sorted(expected)


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.range(100).select("id", F.lit("x").alias("lang"), m.digest(F.col("id")).alias("leaf"))
    proved = m.manifest(docs, "leaf", "lang", "id")
    same = m.fold(m.digest(F.when(F.col("id") % 10 == 3, -1).otherwise(F.col("id"))), F.col("proof")) == F.col("root")
    assert proved.filter(~same).count() == 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert m.manifest(docs, "leaf", "lang", "doc_id").count() == 0
