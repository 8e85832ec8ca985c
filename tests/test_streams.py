"""Delivery streams: keep-first staging across restarts, day totals with late rows, first-delivery members."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from retailmart.sources.warehouse import Warehouse
from retailmart.streaming import deliveries as DL

ORDER_DDL = ("id bigint, uniq_id string, date_time timestamp_ntz, city_id int, city_name string, "
             "customer_id bigint, first_name string, last_name string, item_id int, item_name string, "
             "quantity bigint, payment_amount decimal(14,2), status string, batch_date date")


def _row(i, uid, day, item, name, amount, status, batch):
    return (i, uid, dt.datetime.combine(day, dt.time(10)), 1, "c", 5, "f", "l", item, name, 1, D(amount), status,
            batch)


# Made-up deliveries: a full extract, then two daily batches with a resent key, a late row and a NULL key.
DELIVERIES = [
    [_row(1, "a", dt.date(2026, 12, 1), 10, "tea", "5.00", "shipped", None),
     _row(2, "a", dt.date(2026, 12, 1), 10, "tea", "6.00", "shipped", None),
     _row(3, None, dt.date(2026, 12, 1), 10, "tea", "1.00", "shipped", None)],
    [_row(4, "a", dt.date(2026, 12, 18), 10, "Tea", "7.00", "refunded", dt.date(2026, 12, 18)),
     _row(5, "b", dt.date(2026, 12, 18), 20, "mug", "3.00", "refunded", dt.date(2026, 12, 18))],
    [_row(6, "c", dt.date(2026, 12, 1), 20, "cup", "2.00", "shipped", dt.date(2026, 12, 19)),
     _row(7, None, dt.date(2026, 12, 19), 30, "pot", "4.00", "shipped", dt.date(2026, 12, 19))],
]


def _deliver(spark, landing, rows, name):
    """Write made-up rows as a delivery of one file per row."""
    spark.createDataFrame(rows, ORDER_DDL).repartition(max(len(rows), 1), "id").write.parquet(os.path.join(landing, name))


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2, 1, 0], [3, 1, 5, 0, 6, 2, 4]])
@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_results_do_not_depend_on_files_or_their_order(spark, tmp_path, order, files_per_batch):
    landing, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))
    rows = [r for d in DELIVERIES for r in d]
    # The streams stop and restart in between.  With small micro-batches, the last run leaves its orders unsettled.
    for name, part, settle in (("first", order[:3], True), ("rest", order[3:], files_per_batch is None)):
        _deliver(spark, landing, [rows[i] for i in part], name)
        DL.stage_order_stream(spark, landing, wh, str(tmp_path / "ckpt-staging"), files_per_batch, settle)
        DL.grow_item_members(spark, landing, wh, str(tmp_path / "ckpt-items"), files_per_batch)

    staged = sorted((r.uniq_id or "", str(r.payment_amount)) for r in DL.staged_order_stream(wh).collect())
    assert staged == [("", "1.00"), ("", "4.00"), ("a", "5.00"), ("b", "3.00"), ("c", "2.00")]

    totals = {r.sale_date: (r.orders, r.refunds, r.net_revenue) for r in DL.daily_sales_totals(wh).collect()}
    assert totals == {
        dt.date(2026, 12, 1): (3, 0, D("8.00")),
        dt.date(2026, 12, 18): (1, 1, D("-3.00")),
        dt.date(2026, 12, 19): (1, 0, D("4.00")),
    }

    members = sorted((r.item_id, r.item_name, r.first_batch) for r in DL.item_members(wh).collect())
    assert members == [(10, "tea", None), (20, "mug", dt.date(2026, 12, 18)), (30, "pot", dt.date(2026, 12, 19))]


def test_settled_orders_are_read_without_a_shuffle(spark, tmp_path):
    landing, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))

    def run(settle):
        DL.stage_order_stream(spark, landing, wh, str(tmp_path / "ckpt"), settle=settle)
        orders = DL.staged_order_stream(wh)
        return orders.count(), "Exchange" in orders._jdf.queryExecution().executedPlan().toString()

    _deliver(spark, landing, DELIVERIES[1], "late")
    assert run(settle=False) == (2, True)
    _deliver(spark, landing, DELIVERIES[0], "early")  # holds the delivery of "a" that counts
    assert run(settle=True) == (3, False)
    assert run(settle=True) == (3, False)
    assert len(wh.marks(DL.SETTLED_ORDERS)) == 1  # nothing new, nothing written


def test_null_counts_per_delivered_batch(spark, tmp_path):
    landing, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))
    for i, rows in enumerate(DELIVERIES):
        _deliver(spark, landing, rows, f"d{i}")
    DL.count_customer_nulls(spark, {"user_order_log": landing}, wh, str(tmp_path / "ckpt"))
    got = {r.batch_date: (r.rows, r.null_customers) for r in DL.customer_null_counts(wh).collect()}
    assert got == {None: (3, 0), dt.date(2026, 12, 18): (2, 0), dt.date(2026, 12, 19): (2, 0)}
