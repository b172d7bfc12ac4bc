import pytest

from shoplake.plans import users as U

from .oracle import assert_same

CASES = [
    (U.cells_latest, U.CELLS_LATEST_SQL),
    (U.cells_get_rows, U.CELLS_GET_ROWS_SQL),
    (U.cells_scan_range, U.CELLS_SCAN_RANGE_SQL),
    (U.cells_row_key_less, U.CELLS_ROW_KEY_LESS_SQL),
    (U.cells_family_filter, U.CELLS_FAMILY_FILTER_SQL),
    (U.cells_qualifier_filter, U.CELLS_QUALIFIER_FILTER_SQL),
    (U.cells_value_filter, U.CELLS_VALUE_FILTER_SQL),
    (U.cells_column_value_rows, U.CELLS_COLUMN_VALUE_ROWS_SQL),
    (U.cells_prefix_rows, U.CELLS_PREFIX_ROWS_SQL),
    (U.cells_page, U.CELLS_PAGE_SQL),
    (U.cells_filter_all, U.CELLS_FILTER_ALL_SQL),
    (U.cells_copy_columns, U.CELLS_COPY_COLUMNS_SQL),
    (U.cells_bulk_load, U.CELLS_BULK_LOAD_SQL),
    (U.user_families_pack, U.USER_FAMILIES_PACK_SQL),
    (U.families_to_topic, U.FAMILIES_TO_TOPIC_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)
