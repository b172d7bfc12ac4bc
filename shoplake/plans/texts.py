"""Token counting over text lines (``documents``) with Java split rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import java_split
from ..sinks.files import write_lines
from ..sources.tables import load


def token_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each token, splitting on single spaces; case, punctuation
    and the empty token all count.  Counting is partially aggregated before
    the shuffle, so frequent tokens never pile up in one task."""
    tokens = lines.select(F.explode(java_split(col, " ")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document (split at ``\\n``; a ``\\r`` stays)."""
    docs = load(spark, data_dir, "documents")
    return docs.select(F.explode(F.split("text", "\n", -1)).alias("line"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts(document_lines(spark, data_dir))


def export_word_count(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``word TAB count`` lines to ``out_dir``."""
    write_lines(word_count(spark, data_dir), out_dir, sep="\t")


WORD_COUNT_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
t AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM lines)
SELECT word, count(*) AS occurrences FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""
