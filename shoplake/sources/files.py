"""File-system sources: a recursive inventory of a directory as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) with its size and
    modification time.

    Listing is done by Spark's file index (in parallel for large trees);
    selecting only metadata columns means no file content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.col("length").alias("size"), "modificationTime")


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file of the Parquet table at ``path`` with its size, modification
    time and number of rows, so that small or empty files show.

    Rows are counted per file without reading a column of them."""
    name = F.col("_metadata.file_path")
    rows = spark.read.parquet(path).groupBy(name.alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return (files.select(name.alias("path"), F.col("length").alias("size"), "modificationTime")
            .join(rows, "path", "left").withColumn("rows", F.coalesce("rows", F.lit(0))))
