"""Roots and proofs of the Merkle manifest against a plain recursive tree."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tessera.llm import manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def fold(nodes):
    """The root over nodes, and each node's siblings level by level."""
    proofs, own = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, below in enumerate(own):
            first = k - k % 3
            for i in below:
                proofs[i] += [n for j, n in enumerate(nodes[first: first + 3], first) if j != k]
        nodes = [H(*nodes[k: k + 3]) for k in range(0, len(nodes), 3)]
        own = [sum(own[k: k + 3], []) for k in range(0, len(own), 3)]
    return nodes[0], proofs


def brute(docs):
    leaf = lambda row: H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {}
    for d in docs:
        groups.setdefault(d[1], []).append(d)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        rows = sorted(groups[name], key=lambda d: (d[0] is not None, d[0] or 0, leaf(d)))
        trees.append((rows, *fold([leaf(d) for d in rows])))
    root, tops = fold([t[1] for t in trees])
    out = []
    for (rows, subroot, proofs), top in zip(trees, tops):
        for d, proof in zip(rows, proofs):
            hit = d[0] is not None and crc32(str(d[0]).encode()) % 2 == 0 and "\n" in (d[4] or "")
            out.append((d[0], leaf(d), subroot, root, H(*proof, *top), not hit))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_same_roots_and_proofs_as_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    """Made-up documents with a hot source, a lone one, missing values and repeated rows."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(levels)
    docs = [(k, rng.choice(["hot", "hot", "hot", "b", "é", None]), "en", 5, f"t{k}\nx") for k in range(90)]
    docs += [(200, "lone", None, None, None), (None, "b", "en", 0, ""), (None, None, None, None, None), docs[0], docs[0], (201, "b", "de", 60_000, "a\n" * 30_000)]
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.verified_documents(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:5] + (r.verified,) for r in got), key=str) == brute(docs)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_positions_follow_from_subtree_sizes():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 27, 28, 100):
        levels, nodes = manifest.depth(leaves, 9), [str(k) for k in range(leaves)]
        log = manifest.append(nodes, levels)
        for level in range(levels + 1):
            at = manifest.positions(level, np.arange(len(nodes)), leaves, levels)
            assert [log[k] for k in at] == nodes
            nodes = [H(*nodes[k: k + 3]) for k in range(0, len(nodes), 3)]


def test_empty_table_and_extra_columns(spark):
    rows = spark.createDataFrame([(1, "a", "x", 7, 8)], "doc_id long, source string, leaf string, tree int, proof int")
    assert manifest.prove(rows.limit(0)).count() == 0
    one = manifest.prove(rows).first()
    assert one.root == one.subroot == one.leaf == "x" and one.proof == []
