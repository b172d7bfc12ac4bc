"""Partition-at-a-time transforms with one-time setup, such as loading a
side file shipped to every executor.

``mapInPandas`` hands each task an iterator of Arrow batches; the setup runs
once per task before the first batch, and each batch is transformed with
vectorised pandas code, so there is no per-row Python call.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame


def ship_file(df: DataFrame, path: str) -> str:
    """Send ``path`` to every executor; returns the name to open it by."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path.rstrip("/"))


def ship_folder(df: DataFrame, path: str) -> list[str]:
    """Send the data files of a folder (on any file system Spark reads) to
    every executor; returns the names to open them by.  The files go one by
    one, as a cluster takes no whole folder from a local path."""
    files = sorted(df.sparkSession.read.text(path).inputFiles())
    return [unquote(ship_file(df, f)) for f in files]


def read_lines(paths: Iterable[str]) -> list[str]:
    """All lines that are not empty of the given local files."""
    lines: list[str] = []
    for path in paths:
        with open(path, encoding="utf-8") as fh:
            lines += [ln.rstrip("\n") for ln in fh if ln.rstrip("\n")]
    return lines


def side_file_path(name: str) -> str:
    """Local path of a shipped file inside a task."""
    return SparkFiles.get(name)


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn(batch, state)`` to every Arrow batch, where ``state`` is
    built once per task by ``setup()``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for batch in batches:
            yield fn(batch, state)

    return df.mapInPandas(run, schema)
