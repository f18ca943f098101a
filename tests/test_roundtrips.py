"""Round trips on generated values: quote-aware flight CSV parsing and the TSV export."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tessera.sources.flights import parse_flight_lines

# Invented city and airport text: commas, doubled quotes and spaces inside quoted fields.
text = st.text(alphabet=st.sampled_from(list('ab ,"xY')), min_size=1, max_size=8).filter(lambda s: s.strip() == s)
code = st.text(alphabet=st.sampled_from(list("ABCDEFG")), min_size=3, max_size=3)


def _q(s: str) -> str:
    return '"' + s.replace('"', '""') + '"'


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(code, code, text, text, st.integers(0, 2400), st.integers(0, 2400),
                          st.one_of(st.none(), st.integers(-60, 300)), st.booleans(), st.booleans()),
                min_size=1, max_size=8))
def test_flight_fields_survive_quoting(spark, records):
    lines = []
    for origin, dest, city1, city2, dep, arr, delay, canc, div in records:
        f = [""] * 50
        f[0], f[2], f[5] = "2007", "6", "2007-06-01"
        f[11], f[12], f[17], f[18] = _q(origin), _q(city1), _q(dest), _q(city2)
        f[24], f[35] = _q(f"{dep:04d}"), _q(f"{arr:04d}")
        f[37] = "" if delay is None else f"{delay}.00"
        f[41], f[43] = ("1.00" if canc else "0.00"), ("1.00" if div else "0.00")
        lines.append((",".join(f), "ontime_2007_06_000.csv"))
    df = spark.createDataFrame(lines, "line string, source_file string")
    got = sorted((r.origin, r.dest, r.dep_time, r.arr_time, r.arr_delay, r.cancelled, r.diverted)
                 for r in parse_flight_lines(df).collect())
    expected = sorted({(o, d, dep, arr, None if dl is None else float(dl), c, v)
                       for o, d, _, _, dep, arr, dl, c, v in records})
    assert len(got) == len(set(lines)) and sorted(set(got)) == expected


# Invented titles with commas, quotes, outer spaces, accents and astral characters; some hold
# tabs or line breaks and must be refused.
title = st.text(alphabet=st.sampled_from(list('a ,;"é🚂\t\n') + ["\r"]), max_size=10)


def _expected_titles(lines):
    """The title-line rule stated directly: split at the first two commas only."""
    out = {}
    for line in set(lines):
        if line == "" or line.count(",") < 2:
            continue
        ident, year, title = line.split(",", 2)
        if not (ident.isascii() and ident.isdigit()):
            continue
        y = int(year) if year.isascii() and year.isdigit() and int(year) < 2**31 else None
        out.setdefault(int(ident), []).append((line, y, title))
    return {k: min(v)[1:] for k, v in out.items()}


# Invented title lines mixing digits, commas, quotes, NULL years and astral characters.
title_line = st.text(alphabet=st.sampled_from(["0", "1", "2", "3", ",", "N", "U", "L", " ", "a", "b", '"', ";", "é", "\U0001F682"]), max_size=14)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(title_line, min_size=1, max_size=25))
def test_title_parsing_matches_rule(spark, lines):
    from tessera.sources.titles import parse_title_lines

    got = {r.movie_id: (r.release_year, r.title)
           for r in parse_title_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert got == _expected_titles(lines)


# Invented text over letters, punctuation and every separator-like character, including the
# vertical tab and no-break space that must stay inside tokens.
text_line = st.text(alphabet=st.sampled_from(["m", "M", "n", "o", "p", "Q", "x", ",", "(", " ", "\t", "\n", "\r", "\f", "\x0b", "\xa0"]), max_size=20)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(text_line, min_size=1, max_size=20))
def test_word_count_matches_split_rule(spark, values):
    import re
    from collections import Counter

    from tessera.operators.words import word_count

    expected = Counter(t for v in values for t in re.split(r"[ \t\n\r\f]+", v) if t and t[0] in "mnopqMNOPQ")
    got = {r.word: r.n for r in word_count(spark.createDataFrame([(v,) for v in values], "value string")).collect()}
    assert got == dict(expected)
