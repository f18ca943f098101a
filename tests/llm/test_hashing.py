"""Word hashes of many texts at once against splitting each text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import hashing
from tessera.llm.similar import alike, shingle_sets

TEXTS = ["One two  ONE\ttwo", None, "", " \n", "é É x", "ab", "a b", "x\x1fy x y", "word " * 40, "long" * 50 + " end", "a b c d e f g a b c d e"]


@pytest.mark.parametrize("step", [1, 16, 1 << 20])
def test_equal_words_have_equal_hashes(monkeypatch, step):
    monkeypatch.setattr(hashing, "STEP", step)
    with np.errstate(over="ignore"):
        own, at = hashing.word_hashes(pa.array(["skipped", *TEXTS, "too"]).slice(1, len(TEXTS)))
    words = [(t or "").encode().lower().split() for t in TEXTS]
    assert np.diff(at).tolist() == list(map(len, words))
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, own.tolist()))) == len(set(flat)) == len(set(own.tolist()))


def test_sizes_of_shingle_sets():
    own, at = shingle_sets(pa.array(TEXTS))
    words = [(t or "").encode().lower().split() for t in TEXTS]
    assert np.diff(at).tolist() == [len({tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))}) if w else 0 for w in words]
    assert all((np.diff(own[a:b].astype(object)) > 0).all() for a, b in zip(at, at[1:]))


def test_similarity_at_the_threshold():
    base = [f"w{k}" for k in range(20)]  # 16 shingles
    texts = [" ".join(base[:n]) for n in (16, 15)]  # 12 and 11 of them
    assert alike(pa.array([" ".join(base)] * 2), pa.array(texts)).to_pylist() == [True, False]
    assert alike(pa.array([""]), pa.array([""])).to_pylist() == [False]
