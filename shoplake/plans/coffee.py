"""Sales reports over the coffee-chain export (``coffee_chain``).

"Volume" is the sum of ``marketing``.  Every report is one partial
aggregation (map-side combine, then a shuffle of one row per group and
task) followed by a sort of the small result; CSV reports are written in
that order by range-partitioned tasks, never funnelled into one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import top_n_per_group
from ..session import scratch_path
from ..sinks.files import write_sorted_csv
from ..sources.readers import WHOLE_TEXT, inferred_types
from ..sources.tables import load


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "coffee_chain")


def sales_csv_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The column types that the sales export has once it is CSV, judged on all
    its values (``readers.with_inferred_types`` gives the export in them)."""
    out = out_dir or scratch_path(spark, "sales-csv")
    rows = sales(spark, data_dir)
    rows.write.options(quoteAll=True, **WHOLE_TEXT).csv(out)
    texts = ", ".join(f"`{c}` string" for c in rows.columns)
    return inferred_types(spark.read.schema(texts).options(multiLine=True, **WHOLE_TEXT).csv(out))


def with_product(df: DataFrame) -> DataFrame:
    return df.where(F.col("product").isNotNull())


def volume(col: str = "marketing") -> F.Column:
    return F.sum(col).cast("double")


def coffee_volume_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sales(spark, data_dir).groupBy("product").agg(volume().alias("number"))
            .orderBy(F.col("number").desc_nulls_last(), "product"))


def coffee_volume_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sales(spark, data_dir).groupBy("market", "state").agg(volume().alias("number"))
            .orderBy(F.col("number").desc_nulls_last(), "market", "state"))


def coffee_volume_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sales(spark, data_dir).groupBy("market").agg(volume().alias("number"))
            .orderBy(F.col("number").desc_nulls_last(), "market"))


def coffee_profit_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sales(spark, data_dir).groupBy("product")
            .agg(F.avg("coffee_sales").alias("avg_sales"), F.avg("profit").alias("avg_profit"))
            .orderBy(F.col("avg_profit").desc_nulls_last(), "product"))


def coffee_profit_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return (with_product(sales(spark, data_dir)).groupBy("product")
            .agg(F.avg("coffee_sales").alias("avg_sales"), F.avg("profit").alias("avg_profit"),
                 volume().alias("number"))
            .orderBy(F.col("number").desc_nulls_last(), "product"))


def coffee_cost_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return (with_product(sales(spark, data_dir)).groupBy("product")
            .agg(F.avg("profit").alias("avg_profit"), volume().alias("number"),
                 F.avg("total_expenses").alias("other_cost"))
            .orderBy(F.col("number").desc_nulls_last(), "product"))


def coffee_sales_by_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sales(spark, data_dir).groupBy("market", "market_size")
            .agg(F.sum("coffee_sales").cast("double").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), "market", "market_size"))


def coffee_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: means of sales, profit and expenses; ``total_sales`` counts
    each product's whole volume once per sale row of the type, and
    ``plain_volume`` is the type's own volume.

    The repeated volume is computed from per-(type, product) row counts and
    per-product volumes, so no sale row is joined back to anything.
    """
    rows = with_product(sales(spark, data_dir))
    per_pair = rows.groupBy("type", "product").agg(
        F.count(F.lit(1)).alias("n"), F.sum("marketing").alias("vol"),
        F.sum("coffee_sales").alias("s_sales"), F.sum("profit").alias("s_profit"),
        F.sum("total_expenses").alias("s_cost"))
    per_product = per_pair.groupBy("product").agg(F.sum("vol").alias("product_vol"))
    pairs = per_pair.join(per_product, "product")
    return (pairs.groupBy("type").agg(
        (F.sum("s_sales") / F.sum("n")).alias("avg_sales"),
        (F.sum("s_profit") / F.sum("n")).alias("avg_profit"),
        F.sum(F.col("n") * F.col("product_vol")).cast("double").alias("total_sales"),
        (F.sum("s_cost") / F.sum("n")).alias("other_cost"),
        F.sum("vol").cast("double").alias("plain_volume"))
        .orderBy(F.col("total_sales").desc_nulls_last(), "type"))


def coffee_top_product_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product with the largest volume in each market (ties: the product
    first in byte order)."""
    per_pair = (with_product(sales(spark, data_dir)).groupBy("market", "product")
                .agg(F.coalesce(volume(), F.lit(0.0)).alias("number")))
    best = top_n_per_group(per_pair, ["market"], [F.col("number").desc(), F.col("product").asc()], 1)
    return best.select("market", "product", "number")


def coffee_monthly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per month and market, with the year to date and the
    same month of the year before.

    Rows without a real month/day/year date are left out.  Months are compared
    by their number, so a gap between them shifts nothing."""
    date = F.when(F.col("sale_date").rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
                  F.try_to_timestamp("sale_date", F.lit("M/d/yyyy")))
    monthly = (sales(spark, data_dir).select(F.trunc(date, "month").alias("month"), "market", "coffee_sales", "profit")
               .where("month is not null").groupBy("month", "market")
               .agg(F.sum("coffee_sales").cast("double").alias("sales"), F.sum("profit").cast("double").alias("profit")))
    year = F.year("month")
    to_date = Window.partitionBy("market", year).orderBy("month")
    year_before = Window.partitionBy("market").orderBy(12 * year + F.month("month")).rangeBetween(-12, -12)
    return (monthly.withColumn("sales_to_date", F.sum("sales").over(to_date))
            .withColumn("sales_year_before", F.max("sales").over(year_before))
            .withColumn("ratio", F.try_divide("sales", "sales_year_before")))


def write_report(report: DataFrame, path: str) -> None:
    """A report as CSV with a header row, keeping the report's row order."""
    write_sorted_csv(report, path, order=[], header=True)


# Reference SQL (DuckDB) for the reports.
COFFEE_VOLUME_BY_PRODUCT_SQL = \
    "SELECT product, CAST(sum(marketing) AS DOUBLE) AS number FROM coffee_chain GROUP BY 1"
COFFEE_VOLUME_BY_STATE_SQL = \
    "SELECT market, state, CAST(sum(marketing) AS DOUBLE) AS number FROM coffee_chain GROUP BY 1, 2"
COFFEE_VOLUME_BY_MARKET_SQL = \
    "SELECT market, CAST(sum(marketing) AS DOUBLE) AS number FROM coffee_chain GROUP BY 1"
COFFEE_PROFIT_BY_PRODUCT_SQL = \
    "SELECT product, avg(coffee_sales) AS avg_sales, avg(profit) AS avg_profit FROM coffee_chain GROUP BY 1"
COFFEE_PROFIT_VS_VOLUME_SQL = """
SELECT product, avg(coffee_sales) AS avg_sales, avg(profit) AS avg_profit, CAST(sum(marketing) AS DOUBLE) AS number
FROM coffee_chain WHERE product IS NOT NULL GROUP BY 1
"""
COFFEE_COST_VS_VOLUME_SQL = """
SELECT product, avg(profit) AS avg_profit, CAST(sum(marketing) AS DOUBLE) AS number, avg(total_expenses) AS other_cost
FROM coffee_chain WHERE product IS NOT NULL GROUP BY 1
"""
COFFEE_SALES_BY_MARKET_SIZE_SQL = """
SELECT market, market_size, CAST(sum(coffee_sales) AS DOUBLE) AS total_sales FROM coffee_chain GROUP BY 1, 2
"""
COFFEE_SUMMARY_BY_TYPE_SQL = """
WITH r AS (SELECT * FROM coffee_chain WHERE product IS NOT NULL),
v AS (SELECT product, sum(marketing) AS vol FROM r GROUP BY 1)
SELECT type, avg(coffee_sales) AS avg_sales, avg(profit) AS avg_profit, CAST(sum(v.vol) AS DOUBLE) AS total_sales,
       avg(total_expenses) AS other_cost, CAST(sum(marketing) AS DOUBLE) AS plain_volume
FROM r JOIN v USING (product) GROUP BY type
"""
COFFEE_TOP_PRODUCT_PER_MARKET_SQL = """
WITH p AS (SELECT market, product, coalesce(CAST(sum(marketing) AS DOUBLE), 0) AS number
           FROM coffee_chain WHERE product IS NOT NULL GROUP BY 1, 2)
SELECT market, product, number FROM p
QUALIFY row_number() OVER (PARTITION BY market ORDER BY number DESC, product) = 1
"""

COFFEE_MONTHLY_RESULTS_SQL = """
WITH d AS (SELECT *, CAST(date_trunc('month', try_strptime(sale_date, '%m/%d/%Y')) AS DATE) AS month FROM coffee_chain
           WHERE regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
m AS (SELECT month, market, CAST(sum(coffee_sales) AS DOUBLE) AS sales, CAST(sum(profit) AS DOUBLE) AS profit
      FROM d WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT m.month, m.market, m.sales, m.profit,
       (SELECT sum(t.sales) FROM m t WHERE t.market IS NOT DISTINCT FROM m.market AND year(t.month) = year(m.month)
                                       AND t.month <= m.month) AS sales_to_date,
       b.sales AS sales_year_before, m.sales / nullif(b.sales, 0) AS ratio
FROM m LEFT JOIN m b ON b.market IS NOT DISTINCT FROM m.market AND b.month = m.month - INTERVAL 1 YEAR
"""

SALES_CSV_SCHEMA_SQL = r"""
WITH t AS (SELECT COLUMNS(*)::VARCHAR FROM coffee_chain),
v AS (FROM t UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, count(*) FILTER (WHERE x <> '') AS filled, count(*) AS n,
             count(*) FILTER (WHERE regexp_full_match(x, '[+-]?[0-9]+')) AS whole,
             count(*) FILTER (WHERE x IN ('nan', 'inf', '-inf') OR regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS numbers
      FROM v GROUP BY 1)
SELECT ordinal_position AS position, column_name,
       CASE WHEN filled = 0 THEN 'text' WHEN whole = filled THEN 'integer' WHEN numbers = filled THEN 'double' ELSE 'text' END AS type,
       filled, n - filled AS missing
FROM c JOIN (SELECT column_name, column_index AS ordinal_position FROM duckdb_columns() WHERE table_name = 'coffee_chain') USING (column_name)
"""
