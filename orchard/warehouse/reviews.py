"""Word counts over the raw review text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.functions.words import split_words
from orchard.operators.fs import join
from orchard.operators.wordcount import (heavy_hitters, read_text_lines, text_totals, top_words,
                                         word_count, word_count_by, write_text_pairs)
from orchard.warehouse.tables import export_root, read_table


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def review_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token of the review text, the empty token included."""
    return word_count(review_lines(spark, tables_dir))


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token: line_id, 1-based position and the exact token."""
    return split_words(review_lines(spark, tables_dir), "value", keep=["line_id"])


def review_word_count_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count saved as '(word,count)' text lines, read back line by line."""
    path = join(export_root(spark, "review-word-count-text"), "word_count")
    write_text_pairs(review_word_count(spark, tables_dir), path)
    return read_text_lines(spark, path)


def review_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent non-empty tokens, ties broken by the token text."""
    return top_words(review_lines(spark, tables_dir), 20)


def review_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens and distinct tokens of the review text."""
    return text_totals(review_lines(spark, tables_dir))


def review_word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per source text file."""
    return word_count_by(review_lines(spark, tables_dir), "file_name").select("file_name", "word", "count")


def review_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with at least 0.5% of all tokens (none under 0.4%), counts within 0.1%."""
    return heavy_hitters(review_lines(spark, tables_dir), support=0.005, error=0.001)


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.
# Tokens: split on single spaces after dropping trailing spaces; a non-empty line of spaces has none.

REVIEW_TOKENS_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS pos, toks[pos] AS word FROM (
  SELECT line_id, toks, generate_subscripts(toks, 1) AS pos FROM (
    SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM review_lines))
"""

REVIEW_WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS count FROM ({REVIEW_TOKENS_SQL}) GROUP BY word"

REVIEW_WORD_COUNT_LINES_SQL = f"SELECT '(' || word || ',' || count || ')' AS line FROM ({REVIEW_WORD_COUNT_SQL})"

REVIEW_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({REVIEW_WORD_COUNT_SQL}) WHERE word <> '' ORDER BY count DESC, word LIMIT 20
"""

REVIEW_TOTALS_SQL = f"""
SELECT (SELECT COUNT(*) FROM review_lines) AS n_lines,
       (SELECT COUNT(*) FROM ({REVIEW_TOKENS_SQL})) AS n_tokens,
       (SELECT COUNT(DISTINCT word) FROM ({REVIEW_TOKENS_SQL})) AS n_distinct
"""

REVIEW_WORD_COUNT_PER_FILE_SQL = f"""
SELECT r.file_name, t.word, COUNT(*) AS count
FROM ({REVIEW_TOKENS_SQL}) t JOIN review_lines r USING (line_id) GROUP BY 1, 2
"""
