"""Repeated runs of lines: every long copy goes, the first one and all other text stays."""

from __future__ import annotations

import random

from tessera.llm.lines import GUARANTEE, NOISE, without_repeated_lines


def test_later_copies_of_long_runs_go(spark):
    """Made-up texts with unique lines and shared blocks of one to six lines."""
    rng, fresh = random.Random(9), iter(range(10**9))
    line = lambda n: " ".join(f"w{next(fresh)}" for _ in range(n))
    shared = [[line(60)], [line(30), line(25)], [line(9) for _ in range(6)], [line(5), line(200), line(3)]]
    short = [line(8), line(10)]  # 18 words: too short to be a copied passage
    docs, want = [], {}
    for k in range(80):
        parts, kept = [], []
        for _ in range(3):
            own = [line(rng.randrange(3, 40)) for _ in range(rng.randrange(1, 4))]
            parts += own
            kept += own
            j = rng.randrange(len(shared) + 1)
            if j == len(shared):
                parts += short
                kept += short
            else:
                parts += shared[j]
                assert sum(len(x.split()) for x in shared[j]) >= GUARANTEE
                if not any(shared[j][0] in d[1] for d in docs) and shared[j][0] not in kept:
                    kept += shared[j]
        docs.append((k, "\n".join(parts)))
        want[k] = "\n".join(kept)
    rows = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.text for r in rows} == want
    assert all(r.n_lines - r.n_removed == len(want[r.doc_id].split("\n")) for r in rows)


def test_runs_around_a_common_line_go_whole(spark):
    """Made-up runs of which an earlier document has only the middle line."""
    line = lambda name, n: " ".join(f"{name}-{k}" for k in range(n))
    docs = []
    for j in range(12):
        run = [line(f"a{j}", 20), line(f"b{j}", 30), line(f"c{j}", 20)]
        docs += [(j, "\n".join([line(f"v{j}", 22), run[1], line(f"w{j}", 22)])), *((100 * k + j, "\n".join([line(f"x{j}{k}", 40), *run, line(f"y{j}{k}", 40)])) for k in (1, 2))]
    left = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for j in range(12):
        assert left[200 + j].split("\n") == [line(f"x{j}2", 40), line(f"y{j}2", 40)]
        assert line(f"a{j}", 20) in left[100 + j] and line(f"c{j}", 20) in left[100 + j]


def test_same_as_comparing_all_runs(spark):
    """Made-up texts of a few lines in any order: each line of a long run found before goes, and
    no line goes that is not in a run of NOISE words found before."""
    rng = random.Random(4)
    pool = [" ".join(f"p{j}-{k}" for k in range(rng.choice([3, 8, 14, 20, 30, 60]))) for j in range(14)]
    docs = []
    for k in range(120):
        j = rng.randrange(len(pool) - 5)
        docs.append((k, pool[j: j + rng.randrange(1, 6)] + rng.sample(pool[:j] + pool[j + 5:], 2) + [f"own {k}"]))
    left = without_repeated_lines(spark.createDataFrame([(k, "\n".join(x)) for k, x in docs], "doc_id long, text string")).collect()
    left, seen = {r.doc_id: r.text.split("\n") for r in left}, set()
    for k, x in docs:
        runs = [(a, b) for a in range(len(x)) for b in range(a + 1, len(x) + 1)]
        old = [(sum(len(y.split()) for y in x[a:b]), x[a:b]) for a, b in runs if tuple(x[a:b]) in seen]
        must, may = ({y for n, run in old if n >= least for y in run} for least in (GUARANTEE, NOISE))
        assert must <= set(x) - set(left[k]) <= may
        seen |= {tuple(x[a:b]) for a, b in runs}


def test_odd_rows(spark):
    long = " ".join(f"x{k}" for k in range(60))
    docs = [(4, f"{long}\n\n{long}\nend", "a"), (3, f"start\n{long}", "b"), (None, None, "c"), (5, "", "d"), (6, long, "e"), (6, long, "e"), (7, "\n \n" + "k " * 50_000, "f")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, n_lines string")
    got = without_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert {(r.doc_id, r.text, r.n_removed) for r in got.collect()} == {
        (4, "\nend", 2), (3, f"start\n{long}", 0), (None, None, 0), (5, "", 0), (6, "", 1), (7, "\n \n" + "k " * 50_000, 0)}
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_are_deleted_once_where_results_are_filtered(spark):
    """A filter on n_removed doesn't send the texts to Python a second time."""
    docs = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string")
    plan = without_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
