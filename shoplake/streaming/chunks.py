"""Chunking a keyed stream into consecutive groups of ``n`` rows, holding an
incomplete group in checkpointed state until its remaining rows arrive.

``applyInPandasWithState`` calls the function once per key and micro-batch
with that key's new rows; the leftover rows and the number of chunks
already emitted live in the state store, which the checkpoint restores after
a restart, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

OUTPUT = "sensor_id string, chunk_no long, reading_ids array<long>, temps array<int>"
STATE = "emitted long, held_ids array<long>, held_temps array<int>"


def _chunker(n: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        emitted, ids, temps = 0, [], []
        if state.exists:
            emitted, held_ids, held_temps = state.get
            ids, temps = list(held_ids), list(held_temps)
        rows = pd.concat(list(batches), ignore_index=True).sort_values("reading_id")
        ids += [int(v) for v in rows["reading_id"]]
        temps += [None if pd.isna(v) else int(v) for v in rows["temp"]]
        full = len(ids) // n
        out = pd.DataFrame({
            "sensor_id": [key[0]] * full,
            "chunk_no": [emitted + c + 1 for c in range(full)],
            "reading_ids": [ids[c * n:(c + 1) * n] for c in range(full)],
            "temps": [temps[c * n:(c + 1) * n] for c in range(full)],
        })
        state.update((emitted + full, ids[full * n:], temps[full * n:]))
        yield out

    return step


def chunk_stream(readings: DataFrame, n: int = 2) -> DataFrame:
    """Complete chunks of ``n`` readings per sensor, in reading-id order
    within each batch and continuing across batches."""
    return (readings.select("sensor_id", "reading_id", "temp").groupBy("sensor_id")
            .applyInPandasWithState(_chunker(n), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout))


def start_chunks(readings: DataFrame, out_dir: str, checkpoint: str, n: int = 2,
                 trigger: dict | None = None):
    """Append complete chunks to Parquet files under ``out_dir``; the file
    sink and the state store share the checkpoint, so output is exactly once."""
    return (chunk_stream(readings, n).writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
