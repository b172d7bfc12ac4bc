"""Loading the platform's landed tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``data_dir``.

    Only the columns and rows a query uses are read: Catalyst prunes the
    Parquet schema and pushes filters into the scan.
    """
    return spark.read.parquet(table_path(data_dir, name))
