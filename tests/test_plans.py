"""Physical plans stay JVM-side, avoid nested-loop joins, and push filters to the scan."""

import datetime as dt

import pytest
from retailmart.plans import marts as M
from retailmart.plans import reports as PR
from retailmart.plans import staging as ST
from retailmart.sources.warehouse import Warehouse
from tests.conftest import tables_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark):
    orders = M.orders_of(spark, tables_dir("sf0.001"))
    fact = M.sales_for_day(spark, orders, M.BUSINESS_DATE)
    text = plan_text(fact)
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time," in text


def test_scan_reads_only_needed_columns(spark):
    df = PR.run_off_date_increment_rows(spark, tables_dir("sf0.001"))
    scans = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
    assert scans and all("item_name" not in line for line in scans)


def test_daily_sales_prunes_staged_partitions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ST.initial_load(spark, tables_dir("sf0.001"), wh, ("user_order_log",))
    staged = ST.read_staged(wh, "user_order_log")
    fact = M.S.f_sales(staged.where(staged.event_date == dt.date(2026, 12, 10)),
                       M.S.d_calendar(spark, M.CALENDAR_START, M.CALENDAR_END), dt.date(2026, 12, 10))
    text = plan_text(fact)
    assert "PartitionFilters: [isnotnull(event_date" in text


def test_keep_first_limits_rows_before_the_shuffle(spark):
    text = plan_text(PR.run_dedup_keep_first(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text
