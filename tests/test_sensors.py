import pytest

from shoplake.plans import sensors as S

from .oracle import assert_same

CASES = [
    (S.sensor_tumble_stats, S.SENSOR_TUMBLE_STATS_SQL),
    (S.sensor_tumble_int_avg, S.SENSOR_TUMBLE_INT_AVG_SQL),
    (S.sensor_slide_stats, S.SENSOR_SLIDE_STATS_SQL),
    (S.sensor_window_int_mean, S.SENSOR_WINDOW_INT_MEAN_SQL),
    (S.sensor_session_stats, S.SENSOR_SESSION_STATS_SQL),
    (S.sensor_tumble_by_arrival, S.SENSOR_TUMBLE_BY_ARRIVAL_SQL),
    (S.sensor_slide_by_arrival, S.SENSOR_SLIDE_BY_ARRIVAL_SQL),
    (S.sensor_session_by_arrival, S.SENSOR_SESSION_BY_ARRIVAL_SQL),
    (S.sensor_count_tumble, S.SENSOR_COUNT_TUMBLE_SQL),
    (S.sensor_count_slide, S.SENSOR_COUNT_SLIDE_SQL),
    (S.sensor_chunks, S.SENSOR_CHUNKS_SQL),
    (S.sensor_running_sum, S.SENSOR_RUNNING_SUM_SQL),
    (S.sensor_running_average, S.SENSOR_RUNNING_AVERAGE_SQL),
    (S.sensor_running_trail, S.SENSOR_RUNNING_TRAIL_SQL),
    (S.sensor_running_max_range, S.SENSOR_RUNNING_MAX_RANGE_SQL),
    (S.sensor_running_max_rows, S.SENSOR_RUNNING_MAX_ROWS_SQL),
    (S.sensor_max_avg_last_5s, S.SENSOR_MAX_AVG_LAST_5S_SQL),
    (S.sensor_max_avg_last_rows, S.SENSOR_MAX_AVG_LAST_ROWS_SQL),
    (S.sensor_over_stream, S.SENSOR_OVER_STREAM_SQL),
    (S.sensor_late_tagging, S.SENSOR_LATE_TAGGING_SQL),
    (S.sensor_window_with_lateness, S.SENSOR_WINDOW_WITH_LATENESS_SQL),
    (S.sensor_temp_spikes, S.SENSOR_TEMP_SPIKES_SQL),
    (S.sensor_frames_stream, S.SENSOR_FRAMES_STREAM_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)
