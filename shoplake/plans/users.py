"""Jobs over the wide-column user store (``user_cells``).

Each query first reduces the raw puts to current cells (newest version per
coordinate) and then reads rows, ranges or columns the way a client of the
store would, expressed as filters and semi/anti joins on the cell table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells as C
from ..session import scratch_path
from ..sources.tables import load
from ..sinks.topic import topic_records

USER_FAMILIES = {"f1": ("id", "name", "age"), "f2": ("sex", "address", "phone", "say")}


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest(load(spark, data_dir, "user_cells"))


def cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All puts applied: the newest version of each cell."""
    return current_cells(spark, data_dir)


def write_latest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the merged cells as a new table version and read it back."""
    current_cells(spark, data_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def cells_get_rows(spark: SparkSession, data_dir: str,
                   keys=("0000000002", "0000000006")) -> DataFrame:
    return C.get_rows(current_cells(spark, data_dir), keys, families=["f1"], columns=[("f2", "phone")])


def cells_scan_range(spark: SparkSession, data_dir: str, start: str = "0000000003",
                     stop: str = "0000000007") -> DataFrame:
    return C.scan_range(current_cells(spark, data_dir), start, stop, [("f1", "name"), ("f2", "address")])


def cells_row_key_less(spark: SparkSession, data_dir: str, key: str = "0000000004") -> DataFrame:
    return C.filter_row_key(current_cells(spark, data_dir), "<", key)


def cells_family_filter(spark: SparkSession, data_dir: str, substring: str = "f2") -> DataFrame:
    return C.filter_family(current_cells(spark, data_dir), substring)


def cells_qualifier_filter(spark: SparkSession, data_dir: str, substring: str = "name") -> DataFrame:
    return C.filter_qualifier(current_cells(spark, data_dir), substring)


def cells_value_filter(spark: SparkSession, data_dir: str, substring: str = "8") -> DataFrame:
    return C.filter_value(current_cells(spark, data_dir), substring)


def cells_column_value_rows(spark: SparkSession, data_dir: str, value: str = "Zohes Fafalo") -> DataFrame:
    return C.filter_by_column(current_cells(spark, data_dir), "f1", "name", value)


def cells_prefix_rows(spark: SparkSession, data_dir: str, prefix: str = "000000001") -> DataFrame:
    return C.filter_prefix(current_cells(spark, data_dir), prefix)


def cells_page(spark: SparkSession, data_dir: str, page: int = 3, size: int = 2) -> DataFrame:
    return C.page_rows(current_cells(spark, data_dir), page, size)


def cells_filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_all(current_cells(spark, data_dir), [
        lambda rows: C.filter_prefix(rows, "00"), lambda rows: C.filter_by_column(rows, "f2", "sex", "female")])


def cells_copy_columns(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Copy ``f1:name`` and ``f1:age`` into a separate target table."""
    out = target or scratch_path(spark, "user-copy")
    C.copy_columns(current_cells(spark, data_dir), [("f1", "name"), ("f1", "age")]) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cells_bulk_load(spark: SparkSession, data_dir: str, parts: int | None = None, path: str | None = None,
                    table: str | None = None) -> DataFrame:
    out = path or scratch_path(spark, "user-bulk")
    name = table or "user_cells_" + out.rsplit("-", 1)[-1]
    return C.bulk_load(spark, current_cells(spark, data_dir), out, name, parts)


def user_families_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.pack_families(current_cells(spark, data_dir), USER_FAMILIES)


def families_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per user row with an ``f1`` family, keyed by row key."""
    packed = user_families_pack(spark, data_dir).where(F.col("f1").isNotNull())
    flat = packed.select("row_key", "f1.id", "f1.name", "f1.age")
    msgs = topic_records(flat, key="row_key", value_cols=["id", "name", "age"])
    return msgs.select(F.col("key").alias("row_key"), "id", "name", "age", "value")


CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM user_cells GROUP BY row_key, family, qualifier
"""

CELLS_LATEST_SQL = CURRENT_CELLS_SQL

CELLS_GET_ROWS_SQL = f"""
SELECT * FROM ({CURRENT_CELLS_SQL})
WHERE row_key IN ('0000000002', '0000000006') AND (family = 'f1' OR (family = 'f2' AND qualifier = 'phone'))
"""

CELLS_SCAN_RANGE_SQL = f"""
SELECT * FROM ({CURRENT_CELLS_SQL})
WHERE row_key >= '0000000003' AND row_key < '0000000007'
  AND ((family = 'f1' AND qualifier = 'name') OR (family = 'f2' AND qualifier = 'address'))
"""

CELLS_ROW_KEY_LESS_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE row_key < '0000000004'"

CELLS_FAMILY_FILTER_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE contains(lower(family), 'f2')"

CELLS_QUALIFIER_FILTER_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE contains(lower(qualifier), 'name')"

CELLS_VALUE_FILTER_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE contains(lower(value), '8')"

CELLS_COLUMN_VALUE_ROWS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c WHERE row_key NOT IN (
  SELECT row_key FROM c WHERE family = 'f1' AND qualifier = 'name' AND value <> 'Zohes Fafalo')
"""

CELLS_PREFIX_ROWS_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE starts_with(row_key, '000000001')"

CELLS_PAGE_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c WHERE row_key IN (SELECT DISTINCT row_key FROM c ORDER BY row_key LIMIT 2 OFFSET 4)
"""

CELLS_FILTER_ALL_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c WHERE starts_with(row_key, '00') AND row_key NOT IN (
  SELECT row_key FROM c WHERE family = 'f2' AND qualifier = 'sex' AND value <> 'female')
"""

CELLS_COPY_COLUMNS_SQL = f"""
SELECT row_key, family, qualifier, value FROM ({CURRENT_CELLS_SQL})
WHERE family = 'f1' AND qualifier IN ('name', 'age')
"""

CELLS_BULK_LOAD_SQL = CURRENT_CELLS_SQL

USER_FAMILIES_PACK_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL}),
w AS (SELECT row_key,
        max(CASE WHEN family = 'f1' AND qualifier = 'id' THEN value END) AS f1_id,
        max(CASE WHEN family = 'f1' AND qualifier = 'name' THEN value END) AS f1_name,
        max(CASE WHEN family = 'f1' AND qualifier = 'age' THEN value END) AS f1_age,
        max(CASE WHEN family = 'f2' AND qualifier = 'sex' THEN value END) AS f2_sex,
        max(CASE WHEN family = 'f2' AND qualifier = 'address' THEN value END) AS f2_address,
        max(CASE WHEN family = 'f2' AND qualifier = 'phone' THEN value END) AS f2_phone,
        max(CASE WHEN family = 'f2' AND qualifier = 'say' THEN value END) AS f2_say
      FROM c GROUP BY row_key)
SELECT row_key,
  CASE WHEN coalesce(f1_id, f1_name, f1_age) IS NOT NULL
       THEN {{'id': f1_id, 'name': f1_name, 'age': f1_age}} END AS f1,
  CASE WHEN coalesce(f2_sex, f2_address, f2_phone, f2_say) IS NOT NULL
       THEN {{'sex': f2_sex, 'address': f2_address, 'phone': f2_phone, 'say': f2_say}} END AS f2
FROM w
"""

FAMILIES_TO_TOPIC_SQL = f"""
SELECT row_key, f1.id AS id, f1.name AS name, f1.age AS age,
       CAST(json_object('id', f1.id, 'name', f1.name, 'age', f1.age) AS VARCHAR) AS value
FROM ({USER_FAMILIES_PACK_SQL}) WHERE f1 IS NOT NULL
"""
