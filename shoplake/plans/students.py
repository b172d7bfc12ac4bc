"""Per-class score statistics over a student/score pair of tables.

Students are ``customer`` rows (class = market segment, the birth filter a
positive account balance) and scores are their ``orders`` (score = total
price, kept above a threshold).  Both filters reach the Parquet scans; the
join is an equi-join on the customer key, which adaptive execution turns
into a broadcast join when the filtered customers are small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load


def class_score_stats(students: DataFrame, scores: DataFrame) -> DataFrame:
    """``students(id, class)`` joined to ``scores(id, score)``: sum and mean
    score per class (NULL class is its own group)."""
    pairs = students.join(scores, "id")
    return pairs.groupBy("class").agg(F.sum("score").cast("double").alias("total"),
                                      F.avg("score").cast("double").alias("average"))


def class_scores(spark: SparkSession, data_dir: str, min_balance: float = 0.0,
                 min_score: float = 60000.0) -> DataFrame:
    students = (load(spark, data_dir, "customer").where(F.col("c_acctbal") > min_balance)
                .select(F.col("c_custkey").alias("id"), F.col("c_mktsegment").alias("class")))
    scores = (load(spark, data_dir, "orders").where(F.col("o_totalprice") > min_score)
              .select(F.col("o_custkey").alias("id"), F.col("o_totalprice").alias("score")))
    return class_score_stats(students, scores)


CLASS_SCORES_SQL = """
SELECT c_mktsegment AS class, CAST(sum(o_totalprice) AS DOUBLE) AS total, CAST(avg(o_totalprice) AS DOUBLE) AS average
FROM customer JOIN orders ON o_custkey = c_custkey
WHERE c_acctbal > 0 AND o_totalprice > 60000 GROUP BY 1
"""
