"""Jobs over house listings (``house_sales``): place tokens with Java split
rules, cleaned build years and price statistics per floor class from text
prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decimal_text, integer_text, java_split, keep_digits_or
from ..sources.tables import load

DEFAULT_BUILD_YEAR = "1990"


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "house_sales")


def place_tokens(df: DataFrame) -> DataFrame:
    return df.select("listing_id", F.posexplode(java_split("part_place", " ")).alias("pos", "token"))


def house_place_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of ``part_place`` with its 0-based position."""
    return place_tokens(houses(spark, data_dir)).select("listing_id", F.col("pos").cast("int"), "token")


def distinct_place_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place token used by some listing, once."""
    return place_tokens(houses(spark, data_dir)).select("token").distinct()


def house_age_impute(spark: SparkSession, data_dir: str, default: str = DEFAULT_BUILD_YEAR) -> DataFrame:
    """Build years made only of ASCII digits kept; anything else replaced."""
    return houses(spark, data_dir).select("listing_id", "house_age",
                                          keep_digits_or("house_age", default).alias("house_age_clean"))


def house_mean_price_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean numeric sale price per stored floor value."""
    return (houses(spark, data_dir).groupBy("floor")
            .agg(F.avg(decimal_text("house_sale_money")).alias("avg_price")))


def house_max_price_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest plain-integer sale price per stored floor value."""
    return (houses(spark, data_dir).groupBy("floor")
            .agg(F.max(integer_text("house_sale_money", "int")).alias("max_price")))


# Reference SQL (DuckDB).  Java split: trailing separators are trimmed, the
# empty text is one empty token and a text of only spaces has none.
PLACE_TOKENS_SQL = """
SELECT listing_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT listing_id, CASE WHEN part_place = '' THEN ['']
                              WHEN rtrim(part_place, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(part_place, ' '), ' ') END AS t
      FROM house_sales WHERE part_place IS NOT NULL)
"""

HOUSE_PLACE_TOKENS_SQL = PLACE_TOKENS_SQL

DISTINCT_PLACE_TOKENS_SQL = f"SELECT DISTINCT token FROM ({PLACE_TOKENS_SQL})"

HOUSE_AGE_IMPUTE_SQL = """
SELECT listing_id, house_age,
       CASE WHEN regexp_full_match(house_age, '[0-9]*') THEN house_age ELSE '1990' END AS house_age_clean
FROM house_sales
"""

HOUSE_MEAN_PRICE_BY_FLOOR_SQL = """
SELECT floor, avg(CASE WHEN regexp_full_match(house_sale_money, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                       THEN TRY_CAST(trim(house_sale_money) AS DOUBLE) END) AS avg_price
FROM house_sales GROUP BY floor
"""

HOUSE_MAX_PRICE_BY_FLOOR_SQL = """
SELECT floor, max(CASE WHEN regexp_full_match(house_sale_money, '-?[0-9]+') THEN TRY_CAST(house_sale_money AS INTEGER) END)
       AS max_price
FROM house_sales GROUP BY floor
"""
