"""A summary of the staged order log per customer, item and event day, kept in step with daily staging.

The retention mart needs every staged order of the pairs sold on a day.  This table holds them already added up
by day, so the daily step reads a few numbers per pair and day instead of every order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.expressions import is_refund, signed_amount
from retailmart.operators import retention as R
from retailmart.plans import staging as ST
from retailmart.plans.marts import BUSINESS_DATE, CATCH_UP_START
from retailmart.session import new_work_dir
from retailmart.sources.tables import read_table
from retailmart.sources.warehouse import Warehouse

ROLLUP = "mart/retention_daily_rollup"
ORDERS = "user_order_log"
ROLLUP_SCHEMA = ("customer_id bigint, item_id int, staged_rows bigint, order_events bigint, refund_events bigint, "
                 "signed_amount decimal(24,2), last_order timestamp_ntz, event_date date")


def daily_rollup(staged: DataFrame) -> DataFrame:
    """One row per customer, item and event day of staged orders; undated orders form a day of their own."""
    keyed = staged.where(F.col("customer_id").isNotNull() & F.col("item_id").isNotNull())
    return keyed.groupBy("customer_id", "item_id", "event_date").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count("uniq_id").alias("order_events"),
        F.count_distinct(F.when(is_refund("status"), F.col("uniq_id"))).alias("refund_events"),
        F.sum(signed_amount()).cast("decimal(24,2)").alias("signed_amount"),
        F.max("date_time").alias("last_order"),
    )


def read_rollup(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(ROLLUP_SCHEMA).parquet(wh.path(ROLLUP))


def refresh_days(wh: Warehouse, days: set[dt.date | None]) -> None:
    """Summarise the given event days of staging again; a day without orders leaves the summary."""
    dated = [day for day in days if day is not None]
    wanted = F.col("event_date").isin(dated)
    if None in days:
        wanted = wanted | F.col("event_date").isNull()
    rows = daily_rollup(ST.read_staged(wh, ORDERS).where(wanted)).checkpoint(eager=True)
    wh.overwrite_partitions(ROLLUP, rows, ["event_date"])
    for day in days - {r["event_date"] for r in rows.select("event_date").distinct().collect()}:
        empty = wh.spark.createDataFrame([], rows.drop("event_date").schema)
        empty.write.mode("overwrite").parquet(f"{wh.path(ROLLUP)}/{ST.partition_folder('event_date', day)}")


def stage_orders_with_rollup(wh: Warehouse, batches: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
    """Stage the orders of some days and bring the summary of every event day that this changes up to date."""
    before = ST.days_of_batches(ST.read_all_staged(wh, ORDERS), days)
    rows = ST.stage_log_batches(wh, ORDERS, batches, days)
    refresh_days(wh, before | ST.days_of_batches(ST.read_all_staged(wh, ORDERS), days) | set(days))
    return rows


def retention_from_rollup(rollup: DataFrame, ds: dt.date) -> DataFrame:
    """Retention mart rows for ``ds``, from the summary alone."""
    day = rollup.where(F.col("event_date") == F.lit(ds)).select(
        *R.PAIR, F.col("staged_rows").alias("m"), F.col("signed_amount").alias("s"))
    history = R.history_of_sold_pairs(rollup, day, day.count()).groupBy(*R.PAIR).agg(
        F.sum("staged_rows").alias("n"), F.sum("order_events").alias("k"),
        F.sum("refund_events").alias("refunds"), F.max("last_order").alias("order_date"))
    return R.retention_of_rollup(R.rollup_of_pairs(history, day), ds)


def run_retention_daily_rollup(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                               end: dt.date = BUSINESS_DATE, warehouse: str | None = None) -> DataFrame:
    """The summary after every day's staging through ``end``; that day's retention mart is written from it."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "rollup"))
    ST.initial_load(spark, tables_dir, wh, (ORDERS,), replace=True)
    wh.overwrite(ROLLUP, daily_rollup(ST.read_staged(wh, ORDERS)), ["event_date"])
    orders = read_table(spark, tables_dir, ORDERS)
    stage_orders_with_rollup(wh, orders, [start + dt.timedelta(days=i) for i in range((end - start).days + 1)])
    wh.overwrite("mart/f_customer_retention", retention_from_rollup(read_rollup(wh), end))
    return read_rollup(wh).select("customer_id", "item_id", "event_date", "staged_rows", "order_events",
                                  "refund_events", "signed_amount", "last_order")
