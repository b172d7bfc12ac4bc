"""User-named functions for SQL: scalar, aggregate and table functions.

Preference order, fastest first:

1. SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``) for scalar and
   table functions: their bodies are built-in expressions, so they are
   inlined into the plan and run inside generated code;
2. pandas UDFs, moved in Arrow batches, for logic SQL cannot express;
3. Python UDTFs for table functions that need Python.

A pandas aggregate is not combined map-side: each group is handed whole to
one Python worker.  Use it only over groups whose size is bounded (one
record's tokens, one window of one key), never over a free grouping key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """``CREATE OR REPLACE TEMPORARY FUNCTION name(params) RETURNS returns RETURN body``.

    ``returns`` may be a type or ``TABLE (...)`` for a table function whose
    body is a query.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_pandas_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                           return_type: str) -> None:
    """A vectorised scalar function: Series in, Series of equal length out."""
    spark.udf.register(name, pandas_udf(fn, return_type))


def register_pandas_aggregate(spark: SparkSession, name: str, fn: Callable[[pd.Series], object],
                              return_type: str) -> None:
    """A Series-to-scalar aggregate; see the module note on group sizes."""
    spark.udf.register(name, pandas_udf(fn, return_type))


def register_table_function(spark: SparkSession, name: str, udtf_class) -> None:
    """A Python table function (a class decorated with ``pyspark.sql.functions.udtf``)."""
    spark.udtf.register(name, udtf_class)


def register_views(spark: SparkSession, tables: dict[str, DataFrame | tuple[Iterable, str]]) -> None:
    """Register each table as a temporary view.

    A value is a DataFrame (batch or streaming) or a literal table given as
    ``(rows, ddl_schema)``.
    """
    for name, t in tables.items():
        df = t if isinstance(t, DataFrame) else spark.createDataFrame(list(t[0]), t[1])
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, query: str, **tables) -> DataFrame:
    """Run ``query`` over the given tables registered under their names.

    With a streaming table among them the result is a streaming DataFrame
    (write it with ``writeStream``); ``toStream``-style conversion back to a
    table is a view over the result.
    """
    register_views(spark, tables)
    return spark.sql(query)


def sql_with_functions(spark: SparkSession, query: str, functions: Iterable[Callable[[SparkSession], None]],
                       **tables) -> DataFrame:
    """Register functions (each a callable doing one registration) and
    tables, then run ``query``."""
    for register in functions:
        register(spark)
    return sql_over_views(spark, query, **tables)
