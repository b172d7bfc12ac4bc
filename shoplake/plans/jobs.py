"""Jobs over the scraped job board table (``job_postings``): counts and top
salaries per search key, salary parsing, text lengths, a key-ranged read and
an incremental poll with a stored cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import integer_text, range_upper, terminated_line, text_length
from ..session import scratch_path
from ..sources import incremental
from ..sources.tables import load

COLUMNS = ("job_id", "job_name", "job_url", "job_location", "job_salary", "job_company", "job_experience",
           "job_class", "job_given", "job_detail", "company_type", "company_person", "search_key", "city")


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postings table (a database table landed as Parquet; the same
    jobs run over ``sources.jdbc`` readers)."""
    return load(spark, data_dir, "job_postings")


def count_by_search_key(df: DataFrame) -> DataFrame:
    return (df.where(F.col("search_key").isNotNull()).groupBy("search_key")
            .agg(F.count(F.lit(1)).alias("postings")))


def job_count_by_search_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per search key exactly as stored (NULL key left out)."""
    return count_by_search_key(postings(spark, data_dir))


def with_salary_upper(df: DataFrame) -> DataFrame:
    return df.withColumn("salary_upper", range_upper("job_salary"))


def job_salary_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_salary_upper(postings(spark, data_dir)).select("job_id", "job_salary", "salary_upper")


def job_top_salary_by_search_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search key, the whole posting with the largest salary ceiling
    (ties: the smallest numeric job id).

    ``max_by`` is combined map-side, so a key holding a quarter of the rows
    costs one partial row per task, not a shuffle of all its postings.
    """
    rows = with_salary_upper(postings(spark, data_dir))
    order = F.struct(F.col("salary_upper"), -F.col("job_id").try_cast("decimal(38,0)"))
    others = [c for c in COLUMNS if c != "search_key"]
    best = rows.groupBy("search_key").agg(F.max_by(F.struct(*others, "salary_upper"), order).alias("b"))
    return best.select("search_key", *[F.col(f"b.{c}").alias(c) for c in others + ["salary_upper"]])


def job_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point lengths of selected columns (NULL counts 0)."""
    return postings(spark, data_dir).select(
        "job_id", text_length("job_name").alias("name_len"), text_length("job_salary").alias("salary_len"),
        text_length("job_detail").alias("detail_len"), text_length("search_key").alias("key_len"))


def numeric_id(col: str = "job_id") -> F.Column:
    return integer_text(col, "bigint")


def id_range(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose id, as an integer, lies in ``lo..hi``.  A database is read
    in parallel key ranges instead (``sources.jdbc.read_key_ranges``)."""
    return df.where(numeric_id().between(lo, hi))


def job_postings_range_read(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 75000) -> DataFrame:
    return id_range(postings(spark, data_dir), lo, hi).select(*COLUMNS)


def posting_line() -> F.Column:
    """All 14 columns, each followed by a comma; NULL as empty, no quoting."""
    return terminated_line(*COLUMNS)


def poll_postings(spark: SparkSession, data_dir: str, state_dir: str, sink_dir: str) -> int:
    """One poll: ship postings above the stored cursor; returns the cursor."""
    return incremental.poll_once(spark, postings(spark, data_dir), numeric_id(),
                                 [F.col("job_id"), posting_line().alias("line")], "job_postings", state_dir, sink_dir)


def job_postings_incremental_poll(spark: SparkSession, data_dir: str, polls: int = 2,
                                  root: str | None = None) -> DataFrame:
    """Everything shipped by ``polls`` consecutive polls from cursor 0."""
    base = root or scratch_path(spark, "postings-poll")
    state, sink = f"{base}/state", f"{base}/sink"
    for _ in range(polls):
        poll_postings(spark, data_dir, state, sink)
    return incremental.shipped(spark, sink).select("job_id", "line")


JOB_COUNT_BY_SEARCH_KEY_SQL = """
SELECT search_key, count(*) AS postings FROM job_postings WHERE search_key IS NOT NULL GROUP BY 1
"""

SALARY_UPPER_SQL = """
CASE WHEN job_salary IS NULL OR job_salary = '' OR NOT contains(job_salary, 'k') OR NOT contains(job_salary, '-') THEN 0
     ELSE coalesce(CASE WHEN regexp_full_match(
              list_extract(string_split(regexp_replace(replace(job_salary, 'k', ''), '-+$', ''), '-'), 2), '[0-9]+')
          THEN TRY_CAST(list_extract(string_split(regexp_replace(replace(job_salary, 'k', ''), '-+$', ''), '-'), 2)
                        AS INTEGER) END, 0) END
"""

JOB_SALARY_UPPER_SQL = f"SELECT job_id, job_salary, CAST({SALARY_UPPER_SQL} AS INTEGER) AS salary_upper FROM job_postings"

JOB_TOP_SALARY_BY_SEARCH_KEY_SQL = f"""
SELECT search_key, job_id, job_name, job_url, job_location, job_salary, job_company, job_experience, job_class,
       job_given, job_detail, company_type, company_person, city, salary_upper
FROM (SELECT *, CAST({SALARY_UPPER_SQL} AS INTEGER) AS salary_upper FROM job_postings)
QUALIFY row_number() OVER (PARTITION BY search_key ORDER BY salary_upper DESC, CAST(job_id AS DECIMAL(38,0))) = 1
"""

JOB_TEXT_LENGTHS_SQL = """
SELECT job_id, CAST(coalesce(length(job_name), 0) AS INTEGER) AS name_len,
       CAST(coalesce(length(job_salary), 0) AS INTEGER) AS salary_len,
       CAST(coalesce(length(job_detail), 0) AS INTEGER) AS detail_len,
       CAST(coalesce(length(search_key), 0) AS INTEGER) AS key_len
FROM job_postings
"""

JOB_POSTINGS_RANGE_READ_SQL = """
SELECT job_id, job_name, job_url, job_location, job_salary, job_company, job_experience, job_class, job_given,
       job_detail, company_type, company_person, search_key, city
FROM job_postings WHERE regexp_full_match(job_id, '-?[0-9]+') AND TRY_CAST(job_id AS BIGINT) BETWEEN 1 AND 75000
"""

JOB_POSTINGS_INCREMENTAL_POLL_SQL = """
SELECT job_id, coalesce(job_id, '') || ',' || coalesce(job_name, '') || ',' || coalesce(job_url, '') || ',' ||
       coalesce(job_location, '') || ',' || coalesce(job_salary, '') || ',' || coalesce(job_company, '') || ',' ||
       coalesce(job_experience, '') || ',' || coalesce(job_class, '') || ',' || coalesce(job_given, '') || ',' ||
       coalesce(job_detail, '') || ',' || coalesce(company_type, '') || ',' || coalesce(company_person, '') || ',' ||
       coalesce(search_key, '') || ',' || coalesce(city, '') || ',' AS line
FROM job_postings WHERE regexp_full_match(job_id, '-?[0-9]+') AND TRY_CAST(job_id AS BIGINT) > 0
"""
