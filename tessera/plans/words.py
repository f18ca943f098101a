"""Word-count jobs over free-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import words as ops
from tessera.sources.tables import read_table
from tessera.sources.tsv import sink_by_initial


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "corpus_lines")


def word_count_m_to_q(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word starting with m to q, with its initial bucket."""
    return ops.word_count(_lines(spark, tables_dir))


def write_word_count_m_to_q(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Job: the counts written as one folder per bucket, sorted by word within each."""
    sink_by_initial(word_count_m_to_q(spark, tables_dir), "word", out_path)


def m_to_q_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every qualifying token occurrence with document, line and position."""
    return ops.token_positions(_lines(spark, tables_dir))


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of qualifying words within each document."""
    return ops.word_count_per_document(_lines(spark, tables_dir))


def top_words_per_initial(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each initial bucket."""
    return ops.top_words_per_initial(word_count_m_to_q(spark, tables_dir), k)


def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Words occurring at least ``support`` times the number of qualifying tokens."""
    return ops.frequent_words(_lines(spark, tables_dir), support)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). DuckDB's regex split keeps empty strings, which are dropped.

TOKENS_CTE = r"""
s AS (SELECT doc_name, line_no,
             list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda x: x <> '') AS arr
      FROM corpus_lines),
toks AS (SELECT doc_name, line_no, unnest(arr) AS token, generate_subscripts(arr, 1) AS pos FROM s),
q AS (SELECT * FROM toks WHERE substr(token, 1, 1) IN ('m','n','o','p','q','M','N','O','P','Q'))"""

WORD_COUNT_M_TO_Q_SQL = f"""
WITH {TOKENS_CTE}
SELECT token AS word, count(*) AS n,
       CAST(CASE lower(substr(token, 1, 1)) WHEN 'm' THEN 0 WHEN 'n' THEN 1 WHEN 'o' THEN 2
            WHEN 'p' THEN 3 ELSE 4 END AS INTEGER) AS bucket
FROM q GROUP BY token"""

M_TO_Q_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT doc_name, line_no, CAST(pos AS INTEGER) AS position, token FROM q"""

WORD_COUNT_PER_DOCUMENT_SQL = f"""
WITH {TOKENS_CTE}
SELECT doc_name, token AS word, count(*) AS n FROM q GROUP BY doc_name, token"""

TOP_WORDS_PER_INITIAL_SQL = f"""
WITH c AS ({WORD_COUNT_M_TO_Q_SQL}),
r AS (SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY n DESC, word) AS INTEGER) AS rank,
             word, n FROM c)
SELECT * FROM r WHERE rank <= 10"""

APPROX_TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE}, c AS (SELECT token AS word, count(*) AS approx_n FROM q GROUP BY token)
SELECT word, approx_n FROM c WHERE approx_n >= 0.001 * (SELECT sum(approx_n) FROM c)"""


def word_count_from_files(spark: SparkSession, paths) -> DataFrame:
    """m-to-q word counts over raw text files, every line counted."""
    from tessera.sources.files import scan_lines

    return ops.word_count(scan_lines(spark, paths))
