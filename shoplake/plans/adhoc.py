"""Ad-hoc work over the platform's tables: SQL over registered views, SQL
calling user-named functions, a partition-at-a-time transform with a shipped
side file, and a file inventory."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..operators import partitions, udfs
from ..session import scratch_path
from ..sources.files import table_files
from ..sources.tables import load, table_path

# Temperature bands of the sensor report: a literal table (name, low, high).
TEMPERATURE_BANDS = [("freezing", -1000, 0), ("normal", 0, 40), ("hot", 40, 1000)]

BANDS_REPORT = """
SELECT r.sensor_id, b.band, count(*) AS readings, max(r.temp) AS max_temp, min(r.tp) AS first_tp
FROM sensor_readings r JOIN bands b ON r.temp >= b.low AND r.temp < b.high
GROUP BY r.sensor_id, b.band
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and temperature band: the readings table joined
    in SQL to a literal band table (three rows, broadcast by the planner)."""
    return udfs.sql_over_views(spark, BANDS_REPORT, sensor_readings=load(spark, data_dir, "sensor_readings"),
                               bands=(TEMPERATURE_BANDS, "band string, low int, high int"))


def register_clean_year(spark: SparkSession) -> None:
    udfs.register_sql_function(spark, "clean_year", "s STRING", "STRING",
                               "CASE WHEN s RLIKE '^[0-9]*$' THEN s ELSE '1990' END")


def register_place_words(spark: SparkSession) -> None:
    """Table function: the space-separated words of a text with Java split
    rules (trailing empty words dropped), with their positions."""
    words = ("CASE WHEN s = '' THEN array('') WHEN regexp_replace(s, ' +\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
             "ELSE split(regexp_replace(s, ' +\\\\z', ''), ' ', -1) END")
    udfs.register_sql_function(spark, "place_words", "s STRING", "TABLE (pos INT, word STRING)",
                               f"SELECT pos, col AS word FROM (SELECT posexplode({words}))")


def longest(words: pd.Series) -> str:
    """The longest word; ties go to the first in byte order.  A pandas
    aggregate for use over bounded groups (one record's words)."""
    w = words.dropna()
    if w.empty:
        return None
    lengths = w.str.len()
    best = w[lengths == lengths.max()]
    return min(best, key=lambda s: s.encode("utf-8"))


def register_longest_word(spark: SparkSession) -> None:
    udfs.register_pandas_aggregate(spark, "longest_word", longest, "string")


def register_longest_of(spark: SparkSession) -> None:
    """Scalar SQL function over a word array: the longest word, ties to the
    first in byte order.  Runs as one array expression in generated code."""
    udfs.register_sql_function(
        spark, "longest_of", "words ARRAY<STRING>", "STRING",
        "aggregate(words, CAST(NULL AS STRING), (acc, x) -> CASE WHEN x IS NULL THEN acc "
        "WHEN acc IS NULL OR char_length(x) > char_length(acc) "
        "OR (char_length(x) = char_length(acc) AND x < acc) THEN x ELSE acc END)")


LISTING_WORDS_QUERY = """
SELECT h.listing_id, clean_year(h.house_age) AS build_year, longest_of(collect_list(w.word)) AS longest
FROM house_sales h, LATERAL place_words(h.part_place) w
GROUP BY h.listing_id, h.house_age
"""


def sql_with_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: cleaned build year (SQL scalar function) and the longest
    place word (SQL table function, then a scalar function over the
    listing's own words, a group bounded by one text)."""
    return udfs.sql_with_functions(spark, LISTING_WORDS_QUERY,
                                   [register_clean_year, register_place_words, register_longest_of],
                                   house_sales=load(spark, data_dir, "house_sales"))


BLOCKED_WORDS = ["delete", "drop", "alert"]


def write_side_file(spark: SparkSession, words: list[str]) -> str:
    """The word list as a text folder (one word per line) in the shared
    scratch folder."""
    folder = scratch_path(spark, "blocked-words")
    spark.createDataFrame([(w,) for w in words], "value string").coalesce(1).write.text(folder)
    return folder


def flag_blocked(log: DataFrame, side_folder: str) -> DataFrame:
    """Each log row with ``blocked`` set when its line holds a word from the
    shipped side folder; the words are read once per task."""
    names = partitions.ship_folder(log, side_folder)

    def setup() -> list[str]:
        return partitions.read_lines(map(partitions.side_file_path, names))

    def flag(batch: pd.DataFrame, words: list[str]) -> pd.DataFrame:
        hit = pd.Series(False, index=batch.index)
        for w in words:
            hit |= batch["line"].str.contains(w, regex=False).fillna(False)
        return batch.assign(blocked=hit)

    schema = "log_host string, received_at timestamp, line string, blocked boolean"
    return partitions.map_partitions(log.select("log_host", "received_at", "line"), setup, flag, schema)


def map_partitions_side_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_blocked(load(spark, data_dir, "access_log"), write_side_file(spark, BLOCKED_WORDS))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the access log with their sizes and rows: what a compaction job
    looks at first."""
    return table_files(spark, table_path(data_dir, "access_log"))


SQL_OVER_VIEWS_SQL = """
WITH bands(band, low, high) AS (VALUES ('freezing', -1000, 0), ('normal', 0, 40), ('hot', 40, 1000))
SELECT r.sensor_id, b.band, count(*) AS readings, max(r.temp) AS max_temp, min(r.tp) AS first_tp
FROM sensor_readings r JOIN bands b ON r.temp >= b.low AND r.temp < b.high
GROUP BY r.sensor_id, b.band
"""

SQL_WITH_FUNCTIONS_SQL = """
WITH w AS (
  SELECT listing_id, house_age, unnest(CASE WHEN part_place = '' THEN [''] WHEN rtrim(part_place, ' ') = '' THEN []::VARCHAR[]
                                            ELSE string_split(rtrim(part_place, ' '), ' ') END) AS word
  FROM house_sales WHERE part_place IS NOT NULL)
SELECT listing_id, CASE WHEN regexp_full_match(house_age, '[0-9]*') THEN house_age ELSE '1990' END AS build_year,
       first(word ORDER BY length(word) DESC, word) AS longest
FROM w GROUP BY listing_id, house_age
"""

MAP_PARTITIONS_SIDE_FILE_SQL = """
SELECT log_host, received_at, line, contains(line, 'delete') OR contains(line, 'drop') OR contains(line, 'alert') AS blocked
FROM access_log
"""
