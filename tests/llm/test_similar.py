"""The similarity join against all pairs, and components against a union of sets."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import similar
from tessera.llm.components import components


def brute(docs):
    """component_id and set size of every document, by comparing all pairs."""
    sets = {}
    for i, t in docs:
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, share):
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize("eager", [0.01, 4])
def test_same_groups_as_all_pairs(spark, monkeypatch, eager):
    """Made-up texts with copies that lie around the threshold, in both ways of comparing."""
    monkeypatch.setattr(similar, "PAIRS_PER_MEMBER", eager)
    rng, texts = random.Random(4), []
    common = [f"c{k}" for k in range(60)]
    for size in (3, 7, 8, 12, 40, 66, 70, 90, 300, 1000, 1030):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [base, base[: size * 5 // 6], base + base[: size // 4], base[::-1]]
        texts += [edited(rng, base, share) for share in (0.01, 0.03, 0.05, 0.06, 0.08) for _ in range(3)]
        texts += [common + base, base + common]
    docs = [(k, " ".join(t)) for k, t in enumerate(texts)]
    docs += [(9000, None), (9001, ""), (9002, " \n"), (9003, "A b"), (9004, "a\tB"), (9005, "a b c d e f")]
    rng.shuffle(docs)
    got = similar.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {tuple(r) for r in got} == brute(docs) and len(got) == len(docs)


def test_equal_texts_are_merged_before_blocks_are_grouped(spark, monkeypatch):
    """Made-up copies of one text: each of its blocks comes once, and none is shared."""
    seen, shared_blocks = [], similar.shared_blocks
    monkeypatch.setattr(similar, "shared_blocks", lambda members: seen.append((members.count(), members.distinct().count())) or shared_blocks(members))
    docs = [(k, " ".join(f"w{j}" for j in range(40))) for k in range(50)]
    got = similar.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 50
    assert seen[0][0] == seen[0][1] > 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 120)
    edges = list(zip(ids[:60], ids[1:60])) + [(ids[60], i) for i in ids[61:90]] + [(7_000_001, 7_000_001)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: min(ids[:60]) for i in ids[:60]} | {i: min(ids[60:90]) for i in ids[60:90]}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g"), (5, "a b c d e f g"), (5, "a b c d e f g"), (None, None), (6, "z " * 30_000)], "doc_id long, text string")
    assert sorted(map(str, similar.near_duplicates(docs).collect())) == sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c})" for i, n, c in [(None, 3, 5), (5, 3, 5), (5, 3, 5), (None, 0, None), (6, 1, 6)])
    assert similar.near_duplicates(docs.limit(0)).count() == 0


def test_text_ids_and_rounds_of_pivots(spark, monkeypatch):
    """Made-up near copies whose ids are texts, compared in rounds."""
    monkeypatch.setattr(similar, "PAIRS_PER_MEMBER", 0)
    rng = random.Random(9)
    bases = [[f"w{rng.randrange(9999)}" for _ in range(200)] for _ in range(3)]
    docs = [(f"{g}-{k:02}", " ".join(edited(rng, base, 0.01))) for g, base in enumerate(bases) for k in range(30)]
    got = similar.near_duplicates(spark.createDataFrame(docs, "doc_id string, text string").repartition(5)).collect()
    assert {tuple(r) for r in got} == brute(docs)


def test_rows_for_comparing_are_few_and_short():
    """Made-up copies of two texts: equal texts are sketched once a task, and blocks are short numbers."""
    import numpy as np
    import pyarrow as pa
    from types import SimpleNamespace

    texts = [" ".join(f"{x}{k}" for k in range(40)) for x in "ab"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array([*texts, None, "", *texts] * 3)})
    assert [t for some in similar.long_sketches([batch]) for t in some["text"].to_pylist()] == texts
    ranks = SimpleNamespace(value=np.zeros(1 << similar.COUNTED, np.uint8))
    found = [b for some in similar.rarest_blocks(ranks)([batch]) for b in some["block"].to_pylist()]
    assert found and all(0 <= b < 1 << 40 for b in found)


def test_rows_of_blocks_are_shuffled_once_a_round(spark, monkeypatch):
    """Made-up near copies of a text: parts and pivots of blocks are found without dealing the rows again."""
    plans, stored = [], similar.stored
    monkeypatch.setattr(similar, "stored", lambda rows, name: plans.append((name, rows._jdf.queryExecution().executedPlan().toString())) or stored(rows, name))
    rng = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    docs = [(k, " ".join(edited(rng, base, 0.02))) for k in range(12)]
    assert {tuple(r) for r in similar.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()} == brute(docs)
    rounds = [plan for name, plan in plans if name == "open"]
    assert rounds and all(plan.count("hashpartitioning(block") == 1 for plan in rounds)


def test_blocks_with_the_same_texts_count_as_one(spark, monkeypatch):
    """Made-up pairs of texts that differ in a word: they share many blocks, of which one is enough to compare them."""
    listed, stored = [], similar.stored

    def noted(rows, name):
        table = stored(rows, name)
        if name == "blocks-by-text":
            listed.extend(len(r.blocks) for r in table.collect())
        return table

    monkeypatch.setattr(similar, "stored", noted)
    docs = [(2 * k + j, " ".join([*(f"w{k}-{i}" for i in range(200)), f"end{j}"])) for k in range(5) for j in range(2)]
    assert {tuple(r) for r in similar.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()} == brute(docs)
    assert listed == [1] * 10


def test_both_sides_of_the_last_comparison_are_shuffled_as_one(spark, monkeypatch):
    """Made-up texts that share half of their words."""
    plans, verified = [], similar.verified

    def noted(pairs, *others, **options):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        return verified(pairs, *others, **options)

    monkeypatch.setattr(similar, "verified", noted)
    docs = [(k, " ".join([*(f"w{i}" for i in range(100)), *(f"w{k}-{i}" for i in range(100))])) for k in range(6)]
    assert {tuple(r) for r in similar.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()} == brute(docs)
    assert re.search(r"ReusedExchange .*hashpartitioning\(block", plans[-1])


def test_folded_sketches_are_sketches_of_fewer_bits():
    import pyarrow as pa

    texts = pa.array([" ".join(f"{x}{k}" for k in range(3000)) for x in "ab"])
    some = next(similar.long_sketches([pa.RecordBatch.from_pydict({"text": texts})]))
    assert some["folded"].to_pylist() == similar.parities(*similar.shingle_sets(texts), similar.FOLDED).tolist()
