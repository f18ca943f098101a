"""Word jobs against their reference SQL, plus hand-made lines with odd separators."""

from __future__ import annotations

import pytest

from tessera.operators import words as ops
from tessera.plans import words as plans
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    ("word_count_m_to_q", plans.word_count_m_to_q, plans.WORD_COUNT_M_TO_Q_SQL),
    ("m_to_q_tokens", plans.m_to_q_tokens, plans.M_TO_Q_TOKENS_SQL),
    ("word_count_per_document", plans.word_count_per_document, plans.WORD_COUNT_PER_DOCUMENT_SQL),
    ("top_words_per_initial", plans.top_words_per_initial, plans.TOP_WORDS_PER_INITIAL_SQL),
    ("approx_top_words", plans.approx_top_words, plans.APPROX_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, tables_dir, duck, name, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_separators_and_case(spark):
    lines = spark.createDataFrame(
        [("Map map map, note  Open",), ("quick (quiet) rest map",), ("\tmo\x0bmo x\fpa ",), ("",)],
        "value string",
    )
    got = {r.word: (r.n, r.bucket) for r in ops.word_count(lines).collect()}
    assert got == {
        "Map": (1, 0), "map": (2, 0), "map,": (1, 0), "note": (1, 1), "Open": (1, 2),
        "quick": (1, 4), "mo\x0bmo x": (1, 0), "pa": (1, 3),
    }
