"""A trailing event-time frame on a live stream with bounded disorder.

For every reading, the maximum and mean temperature of its sensor over
``[tp - span, tp]``.  A reading's frame is final once the watermark (the
highest event time seen minus ``delay``) has passed its ``tp``: later rows
with an earlier time are dropped by Spark as late.  Per sensor, the state
holds the readings still needed by open frames (the last ``span`` seconds
before the watermark) and those not yet emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

OUTPUT = "reading_id long, sensor_id string, tp long, max_temp int, avg_temp double"
STATE = "rows array<struct<id:long,tp:long,temp:int,done:boolean>>"


def _frames(span: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        parts = [b[["reading_id", "tp", "temp"]].assign(done=False) for b in batches]
        if state.exists:
            parts.append(pd.DataFrame([tuple(r) for r in state.get[0]], columns=["reading_id", "tp", "temp", "done"]))
        rows = pd.concat(parts, ignore_index=True).sort_values(["tp", "reading_id"], ignore_index=True)
        wm = state.getCurrentWatermarkMs() // 1000
        tps = rows["tp"].to_numpy(dtype="int64")
        temps = pd.to_numeric(rows["temp"], errors="coerce").to_numpy(dtype="float64")
        ready = np.flatnonzero(~rows["done"].to_numpy(dtype=bool) & (tps < wm))
        # Frame [tp - span, tp] of each ready row as index ranges into the
        # time-sorted rows; sums and counts come from prefix sums.
        lo = np.searchsorted(tps, tps[ready] - span, side="left")
        hi = np.searchsorted(tps, tps[ready], side="right")
        present = ~np.isnan(temps)
        csum = np.concatenate([[0.0], np.cumsum(np.where(present, temps, 0.0))])
        ccnt = np.concatenate([[0], np.cumsum(present)])
        sums, cnts = csum[hi] - csum[lo], ccnt[hi] - ccnt[lo]
        maxes = [np.nanmax(temps[a:b]) if c > 0 else np.nan for a, b, c in zip(lo, hi, cnts)]
        out = pd.DataFrame({
            "reading_id": rows["reading_id"].to_numpy()[ready],
            "sensor_id": key[0],
            "tp": tps[ready],
            "max_temp": pd.array([None if np.isnan(m) else int(m) for m in maxes], dtype="Int32"),
            "avg_temp": np.where(cnts > 0, sums / np.maximum(cnts, 1), np.nan),
        })
        done = rows["done"].to_numpy(dtype=bool).copy()
        done[ready] = True
        pending = tps[~done]
        floor_t = min(int(pending.min()) if len(pending) else wm, wm) - span
        keep = tps >= floor_t
        kept = rows.assign(done=done)[keep]
        if len(kept):
            state.update(([{"id": int(i), "tp": int(t), "temp": None if pd.isna(v) else int(v), "done": bool(d)}
                           for i, t, v, d in kept.itertuples(index=False)],))
            nxt = int(pending.min()) if len(pending) else wm + span
            state.setTimeoutTimestamp((nxt + 1) * 1000)
        else:
            state.remove()
        yield out

    return step


def over_time_range_stream(readings: DataFrame, span: int = 5, delay: int = 2) -> DataFrame:
    """Per reading, max and mean temperature over ``[tp - span, tp]`` of its
    sensor, emitted once the watermark passes ``tp``."""
    rows = (readings.select("reading_id", "sensor_id", "tp", "temp")
            .withColumn("_ts", F.timestamp_seconds("tp")).withWatermark("_ts", f"{delay} seconds"))
    return rows.groupBy("sensor_id").applyInPandasWithState(
        _frames(span), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
