"""Placement in proportion to weights, confined movement, and gapless numbering."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

from tessera.llm import shards
from tessera.llm.shards import Shard, document_shards, layout, number_within, place


def test_weights_and_movement(spark):
    keys = spark.range(40_000)
    old = [replace(s, weight=3.0) if s.shard == 5 else s for s in layout(16)]
    new = [replace(s, weight=4.0) if s.shard == 5 else s for s in old]
    rows = place(place(keys, old, "id"), new, "id", "later").collect()
    counts = Counter(r.shard for r in rows)
    total = sum(s.weight for s in old)
    for s in old:
        assert abs(counts[s.shard] / len(rows) - s.weight / total) < 0.01
    for r in rows:
        if r.shard != r.later:  # into the changed region, or inside it into the changed rack or shard
            was, now = old[r.shard], old[r.later]
            assert now.region == 0
            assert was.region != 0 or now.rack == 1
            assert was.rack != 1 or now.shard == 5


def test_one_more_shard_takes_rows_only_into_itself(spark, tables_dir):
    rows = document_shards(spark, tables_dir).collect()
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {24} and 0.01 < len(moved) / len(rows) < 0.09
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_and_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_PIECE", 3)
    docs = spark.createDataFrame([(1, "é", "s"), (1, "é", "s"), (None, None, None), (2, "", "x"), *((k, "t", "s") for k in range(40))],
                                 "doc_id long, text string, shard string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_shards(spark, str(tmp_path), 2).collect()
    assert len(rows) == 44
    assert Counter(r.shard for r in rows).keys() <= {0, 1}
    for k in (0, 1):
        own = sorted(r.slot for r in rows if r.shard == k)
        assert own == list(range(len(own)))
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 1} == {(10, zlib.crc32("é".encode())), (9, zlib.crc32(b"t"))}
    assert {r.size for r in rows if r.doc_id is None} == {8}
    assert number_within(place(docs.limit(0).drop("shard"), [Shard(0, 0, 0)], "doc_id"), "shard", "doc_id", ["doc_id"]).count() == 0


def test_many_shards_keep_the_plan_small(spark):
    placed = place(spark.range(20_000), layout(400), "id")
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(sizes) == 400 and max(sizes) < 110
