import pytest

from shoplake.operators.joins import interval_join
from shoplake.plans import payments as Pay

from .oracle import assert_same

CASES = [
    (Pay.order_receipt_window_join, Pay.ORDER_RECEIPT_WINDOW_JOIN_SQL),
    (Pay.order_receipt_interval_join, Pay.ORDER_RECEIPT_INTERVAL_JOIN_SQL),
    (Pay.order_receipt_reconcile, Pay.ORDER_RECEIPT_RECONCILE_SQL),
    (Pay.order_pay_timeout, Pay.ORDER_PAY_TIMEOUT_SQL),
    (Pay.payment_timeline, Pay.PAYMENT_TIMELINE_SQL),
    (Pay.pay_with_receipts_left, Pay.PAY_WITH_RECEIPTS_LEFT_SQL),
    (Pay.receipts_with_pays_right, Pay.RECEIPTS_WITH_PAYS_RIGHT_SQL),
    (Pay.payment_settlement_daily, Pay.PAYMENT_SETTLEMENT_DAILY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)


def test_interval_join_matches_brute_force(spark):
    left = spark.createDataFrame([("a", t) for t in range(-7, 8)] + [("b", 0), (None, 1)], "k string, lt bigint")
    right = spark.createDataFrame([("a", t, t) for t in range(-10, 11)] + [("a", 2, 99), ("c", 0, 0)],
                                  "k string, rt bigint, tag int")
    got = sorted(tuple(r) for r in interval_join(left, right, "k", "lt", "rt", -3, 3)
                 .select("k", "lt", "rt", "tag").collect())
    want = sorted((lk, lt, rt, tag) for lk, lt in left.collect() for rk, rt, tag in right.collect()
                  if lk is not None and lk == rk and lt - 3 < rt < lt + 3)
    assert got == want
