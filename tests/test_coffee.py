import csv
import os

import pytest

from shoplake.plans import coffee as C

from .oracle import assert_same

CASES = [
    (C.coffee_volume_by_product, C.COFFEE_VOLUME_BY_PRODUCT_SQL),
    (C.coffee_volume_by_state, C.COFFEE_VOLUME_BY_STATE_SQL),
    (C.coffee_volume_by_market, C.COFFEE_VOLUME_BY_MARKET_SQL),
    (C.coffee_profit_by_product, C.COFFEE_PROFIT_BY_PRODUCT_SQL),
    (C.coffee_profit_vs_volume, C.COFFEE_PROFIT_VS_VOLUME_SQL),
    (C.coffee_cost_vs_volume, C.COFFEE_COST_VS_VOLUME_SQL),
    (C.coffee_sales_by_market_size, C.COFFEE_SALES_BY_MARKET_SIZE_SQL),
    (C.coffee_summary_by_type, C.COFFEE_SUMMARY_BY_TYPE_SQL),
    (C.coffee_top_product_per_market, C.COFFEE_TOP_PRODUCT_PER_MARKET_SQL),
    (C.sales_csv_schema, C.SALES_CSV_SCHEMA_SQL),
    (C.coffee_monthly_results, C.COFFEE_MONTHLY_RESULTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)


def test_report_csv_is_written_in_descending_volume(spark, sf_dir, tmp_path):
    out = str(tmp_path / "by_market")
    C.write_report(C.coffee_volume_by_market(spark, sf_dir), out)
    rows = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            with open(os.path.join(out, name)) as fh:
                rows += list(csv.DictReader(fh))
    numbers = [float(r["number"]) for r in rows if r["number"]]
    assert numbers == sorted(numbers, reverse=True)
    assert len(rows) == C.coffee_volume_by_market(spark, sf_dir).count()


def test_one_value_decides_the_type_and_odd_texts_survive(spark, tmp_path):
    rows = [("1", "1.5", "1", 'a "quoted", text\nof two lines', None), ("-2", "NaN", " 2", " ", ""), ("+3", "2e5", None, "\\", None)]
    spark.createDataFrame(rows, "a string, b string, c string, d string, e string").write.parquet(
        str(tmp_path / "coffee_chain.parquet"))
    got = C.sales_csv_schema(spark, str(tmp_path)).orderBy("position").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("integer", 3, 0), ("double", 3, 0), ("text", 2, 1), ("text", 3, 0), ("text", 0, 3)]
