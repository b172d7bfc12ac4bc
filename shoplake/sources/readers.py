"""File and catalog readers: text lines, CSV, JSON lines and catalog tables.

All are Spark's own readers, so files are split across tasks, columns are
pruned and filters pushed down where the format allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); no byte-offset key."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",", header: bool = False,
             multiline: bool = False, timestamp_format: str | None = None) -> DataFrame:
    """CSV with a declared schema (DDL), or all-string columns when none is
    given; quoted fields may span lines with ``multiline``."""
    r = spark.read.option("sep", sep).option("header", header).option("multiLine", multiline)
    if timestamp_format:
        r = r.option("timestampFormat", timestamp_format)
    if schema:
        r = r.schema(schema)
    return r.csv(path)


# CSV that keeps every text whole, whatever quotes, line breaks or spaces it holds.
WHOLE_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# How whole numbers and numbers look in a CSV file; NaN and infinity as Spark writes them.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"


def inferred_types(texts: DataFrame) -> DataFrame:
    """``position, column_name, type, filled, missing`` for every column of a
    table of texts.

    ``type`` is ``integer``, ``double`` or ``text`` and holds for all values,
    not for a sample; NULL and empty texts are missing."""
    def facts(position: int, name: str) -> Column:
        value = F.col(f"`{name}`")
        filled = F.count_if(value != "")
        kind = (F.when(filled == 0, "text").when(F.count_if(value.rlike(INTEGER_TEXT)) == filled, "integer")
                .when(F.count_if(value.rlike(NUMBER_TEXT)) == filled, "double").otherwise("text"))
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"), kind.alias("type"),
                        filled.alias("filled"), (F.count(F.lit(1)) - filled).alias("missing"))
    return (texts.agg(F.array(*[facts(i, c) for i, c in enumerate(texts.columns, 1)]).alias("columns"))
            .select(F.inline("columns")))


def with_inferred_types(texts: DataFrame) -> DataFrame:
    """The table with its columns cast to their inferred types; runs a job."""
    sql_types = {"integer": "bigint", "double": "double", "text": "string"}
    kinds = {r["column_name"]: sql_types[r["type"]] for r in inferred_types(texts).collect()}
    return texts.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).try_cast(kinds[c]).alias(c)
                          for c in texts.columns])


def read_json(spark: SparkSession, path: str, schema: str, skip_bad: bool = True) -> DataFrame:
    """JSON lines with a fixed schema; missing fields are NULL.  Bad lines
    are dropped (``skip_bad``) or fail the read."""
    mode = "DROPMALFORMED" if skip_bad else "FAILFAST"
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session catalog (``db.table`` or ``table``)."""
    return spark.table(name)
