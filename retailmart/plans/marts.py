"""Sales fact and retention mart over the order log in a table folder.

Each ``run_*`` function takes a session and the folder holding the
``<table>.parquet`` files and returns the result DataFrame.  Functions whose
result is a mart table also write it, under ``warehouse`` (a fresh folder
under the checkpoint root when not given), and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators import retention as R
from retailmart.operators import sales as S
from retailmart.session import new_work_dir
from retailmart.sources.tables import read_table
from retailmart.sources.warehouse import Warehouse

# Business calendar covered by the mart and the example run's dates.
CALENDAR_START = dt.date(2026, 6, 1)
CALENDAR_END = dt.date(2026, 12, 31)
BUSINESS_DATE = dt.date(2026, 12, 31)
CATCH_UP_START = dt.date(2026, 12, 18)


def _warehouse(spark: SparkSession, warehouse: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, warehouse or new_work_dir(spark, purpose))


def orders_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_order_log")


def sales_for_day(spark: SparkSession, orders: DataFrame, ds: dt.date,
                  calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END) -> DataFrame:
    return S.f_sales(orders, S.d_calendar(spark, calendar_start, calendar_end), ds)


def run_f_sales(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                warehouse: str | None = None) -> DataFrame:
    """Signed sales of ``ds``, overwriting the ``mart/f_sales`` table."""
    wh = _warehouse(spark, warehouse, "f-sales")
    wh.overwrite("mart/f_sales", sales_for_day(spark, orders_of(spark, tables_dir), ds))
    return wh.read("mart/f_sales")


def run_f_customer_retention(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                             warehouse: str | None = None) -> DataFrame:
    """Retention mart for ``ds`` over the whole order log, overwriting ``mart/f_customer_retention``."""
    wh = _warehouse(spark, warehouse, "retention")
    wh.overwrite("mart/f_customer_retention", retention_for_day(spark, tables_dir, ds))
    return wh.read("mart/f_customer_retention")


def retention_for_day(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE) -> DataFrame:
    """Retention of ``ds``; the day's sales are counted first so a small day can cut the history scan."""
    orders = orders_of(spark, tables_dir)
    sales = sales_for_day(spark, orders, ds)
    return R.f_customer_retention(orders, sales, ds, sales_rows=sales.count())


def run_customer_item_rollup(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE) -> DataFrame:
    orders = orders_of(spark, tables_dir)
    sales = sales_for_day(spark, orders, ds)
    return R.customer_item_rollup(orders, sales, exact_refund_count=True, sales_rows=sales.count())


def run_item_segments(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE) -> DataFrame:
    """Per-item segments of ``ds`` before the latest-order filter."""
    orders = orders_of(spark, tables_dir)
    sales = sales_for_day(spark, orders, ds)
    rollup = R.customer_item_rollup(orders, sales, exact_refund_count=False, sales_rows=sales.count())
    seg = R.item_segments(rollup)
    return seg.select(
        "item_id",
        "new_customers_count",
        "returning_customers_count",
        "refunded_customer_count",
        *[F.col(c).cast("decimal(14,2)").alias(c) for c in
          ("new_customers_revenue", "returning_customers_revenue", "customers_refunded")],
    )


def run_items_last_ordered_on(spark: SparkSession, tables_dir: str, ds: dt.date = dt.date(2026, 12, 15)) -> DataFrame:
    """Items sold on ``ds`` none of whose buyers ordered them again later."""
    orders = orders_of(spark, tables_dir)
    sales = sales_for_day(spark, orders, ds)
    rollup = R.customer_item_rollup(orders, sales, exact_refund_count=False, sales_rows=sales.count())
    per_item = rollup.groupBy("item_id").agg(F.max("order_date").alias("order_date"))
    return R.items_last_ordered_on(per_item, ds)


def run_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekly_retention(orders_of(spark, tables_dir))


def run_retention_as_of(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                        end: dt.date = BUSINESS_DATE) -> DataFrame:
    """Retention per business date in ``[start, end]``, each computed as of its own date."""
    from retailmart.functions.expressions import in_day

    orders = orders_of(spark, tables_dir)
    in_range = orders.where(in_day("date_time", start, end)).count()
    return R.retention_as_of(orders, start, end, sold_pairs_rows=in_range)


def run_sales_history(spark: SparkSession, tables_dir: str, calendar_start: dt.date = CALENDAR_START,
                      calendar_end: dt.date = CALENDAR_END, warehouse: str | None = None) -> DataFrame:
    """Signed sales of every dated order row, written partitioned by ``sale_date``."""
    wh = _warehouse(spark, warehouse, "sales-history")
    calendar = S.d_calendar(spark, calendar_start, calendar_end)
    history = S.sales_history(orders_of(spark, tables_dir), calendar, S.calendar_days(calendar_start, calendar_end))
    wh.overwrite("mart/sales_history", history, partition_by=["sale_date"])
    written = wh.read("mart/sales_history")
    return written.select("sale_date", "date_id", "item_id", "customer_id", "city_id", "quantity",
                          "payment_amount", "status")


def run_retention_orphan_items(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                               warehouse: str | None = None) -> DataFrame:
    """Retention rows of ``ds`` whose item has no parent in ``d_item``; the mart is written only if there are none."""
    from retailmart.operators.keys import foreign_key_check

    wh = _warehouse(spark, warehouse, "orphan-items")
    retention = retention_for_day(spark, tables_dir, ds).checkpoint(eager=True)
    orphans = foreign_key_check(retention, read_table(spark, tables_dir, "d_item"), "item_id").select("item_id")
    if orphans.isEmpty():
        wh.overwrite("mart/f_customer_retention", retention)
    return orphans


def run_cascade_item_delete(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                            deleted_prefix: str = "LEGACY ", warehouse: str | None = None) -> DataFrame:
    """Rewrite the retention table without items deleted from ``d_item``.

    Deleted items are those whose dimension name starts with ``deleted_prefix``.
    The retention table is written first, then rewritten through a checkpoint
    so the overwrite never reads the files it replaces.
    """
    from retailmart.operators.keys import cascade_delete

    wh = _warehouse(spark, warehouse, "cascade")
    wh.overwrite("mart/f_customer_retention", retention_for_day(spark, tables_dir, ds))
    d_item = read_table(spark, tables_dir, "d_item")
    deleted = d_item.where(F.col("item_name").startswith(deleted_prefix)).select("item_id")
    kept = cascade_delete(wh.read("mart/f_customer_retention"), deleted, "item_id").checkpoint(eager=True)
    wh.overwrite("mart/f_customer_retention", kept)
    return wh.read("mart/f_customer_retention")


# Expected results as DuckDB SQL over views named after the tables; the tests
# compare each query with its statement.
F_SALES_SQL = """
SELECT CAST(CASE WHEN DATE '{ds}' BETWEEN DATE '{cal_start}' AND DATE '{cal_end}'
                 THEN year(DATE '{ds}') * 10000 + month(DATE '{ds}') * 100 + day(DATE '{ds}') END AS INTEGER) AS date_id,
       item_id, customer_id, city_id, quantity,
       CAST(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS DECIMAL(14,2)) AS payment_amount,
       CASE WHEN status = 'refunded' THEN 'shipped' ELSE status END AS status
FROM user_order_log
WHERE CAST(date_time AS DATE) = DATE '{ds}'
"""

_ROLLUP_SQL = """
SELECT customer_id, item_id, history.with_key * today.orders AS order_count, history.refunds AS refunded_amount,
       history.orders * today.net AS total_payment, history.latest AS order_date
FROM (SELECT customer_id, item_id, count(*) AS orders,
             sum(payment_amount) FILTER (WHERE status IS DISTINCT FROM 'refunded') AS paid,
             sum(payment_amount) FILTER (WHERE status = 'refunded') AS returned,
             CASE WHEN count(payment_amount) > 0 THEN coalesce(paid, 0) - coalesce(returned, 0) END AS net
      FROM user_order_log WHERE CAST(date_time AS DATE) = DATE '{ds}' GROUP BY customer_id, item_id) today
JOIN (SELECT customer_id, item_id, count(*) AS orders, count(uniq_id) AS with_key, max(date_time) AS latest,
             count(DISTINCT uniq_id) FILTER (WHERE status = 'refunded') AS refunds
      FROM user_order_log GROUP BY customer_id, item_id) history
USING (customer_id, item_id)
"""

CUSTOMER_ITEM_ROLLUP_SQL = f"""
SELECT customer_id, item_id, CAST(order_count AS BIGINT) AS order_count,
       CAST(refunded_amount AS BIGINT) AS refunded_amount,
       CAST(total_payment AS DECIMAL(24,2)) AS total_payment, order_date
FROM ({_ROLLUP_SQL}) t
"""

_SEGMENTS_SQL = f"""
SELECT item_id, max(order_date) AS order_date,
       count(*) FILTER (WHERE order_count = 1) AS new_customers_count,
       sum(DISTINCT total_payment) FILTER (WHERE order_count = 1) AS new_customers_revenue,
       count(*) FILTER (WHERE order_count > 1) AS returning_customers_count,
       sum(DISTINCT total_payment) FILTER (WHERE order_count > 1) AS returning_customers_revenue,
       count(*) FILTER (WHERE refunded_amount > 0) AS refunded_customer_count,
       sum(DISTINCT total_payment) FILTER (WHERE refunded_amount > 0) AS customers_refunded
FROM ({_ROLLUP_SQL}) pairs
GROUP BY item_id
"""

ITEM_SEGMENTS_SQL = f"""
SELECT item_id,
       CAST(new_customers_count AS BIGINT) AS new_customers_count,
       CAST(returning_customers_count AS BIGINT) AS returning_customers_count,
       CAST(refunded_customer_count AS BIGINT) AS refunded_customer_count,
       CAST(new_customers_revenue AS DECIMAL(14,2)) AS new_customers_revenue,
       CAST(returning_customers_revenue AS DECIMAL(14,2)) AS returning_customers_revenue,
       CAST(customers_refunded AS DECIMAL(14,2)) AS customers_refunded
FROM ({_SEGMENTS_SQL}) s
"""

F_CUSTOMER_RETENTION_SQL = f"""
SELECT CAST(new_customers_count AS BIGINT) AS new_customers_count,
       CAST(returning_customers_count AS BIGINT) AS returning_customers_count,
       CAST(refunded_customer_count AS BIGINT) AS refunded_customer_count,
       'weekly' AS period_name,
       CAST(weekofyear(max_date) AS INTEGER) AS period_id,
       item_id,
       CAST(new_customers_revenue AS DECIMAL(14,2)) AS new_customers_revenue,
       CAST(returning_customers_revenue AS DECIMAL(14,2)) AS returning_customers_revenue,
       CAST(customers_refunded AS DECIMAL(14,2)) AS customers_refunded
FROM (SELECT *, order_date AS max_date FROM ({_SEGMENTS_SQL}) s) s
WHERE CAST(order_date AS DATE) = DATE '{{ds}}'
"""

ITEMS_LAST_ORDERED_ON_SQL = f"""
SELECT item_id, max(order_date) AS order_date
FROM ({_ROLLUP_SQL}) t
GROUP BY item_id
HAVING CAST(max(order_date) AS DATE) = DATE '{{ds}}'
"""

WEEKLY_RETENTION_SQL = """
WITH c AS (
    SELECT CAST(yearweek(CAST(date_time AS DATE)) // 100 AS INTEGER) AS period_year,
           CAST(weekofyear(CAST(date_time AS DATE)) AS INTEGER) AS period_id,
           item_id, customer_id,
           count(*) AS orders,
           max(CASE WHEN status = 'refunded' THEN 1 ELSE 0 END) AS refunded,
           sum(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS signed_total,
           sum(CASE WHEN status = 'refunded' THEN payment_amount END) AS refund_total
    FROM user_order_log
    WHERE customer_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT period_year,
       CAST(count(*) FILTER (WHERE orders = 1) AS BIGINT) AS new_customers_count,
       CAST(count(*) FILTER (WHERE orders > 1) AS BIGINT) AS returning_customers_count,
       CAST(count(*) FILTER (WHERE refunded = 1) AS BIGINT) AS refunded_customer_count,
       'weekly' AS period_name, period_id, item_id,
       CAST(sum(signed_total) FILTER (WHERE orders = 1) AS DECIMAL(14,2)) AS new_customers_revenue,
       CAST(sum(signed_total) FILTER (WHERE orders > 1) AS DECIMAL(14,2)) AS returning_customers_revenue,
       CAST(sum(refund_total) FILTER (WHERE refunded = 1) AS DECIMAL(14,2)) AS customers_refunded
FROM c
GROUP BY period_year, period_id, item_id
"""

SALES_HISTORY_SQL = """
SELECT CAST(date_time AS DATE) AS sale_date,
       CAST(CASE WHEN CAST(date_time AS DATE) BETWEEN DATE '{cal_start}' AND DATE '{cal_end}'
                 THEN year(date_time) * 10000 + month(date_time) * 100 + day(date_time) END AS INTEGER) AS date_id,
       item_id, customer_id, city_id, quantity,
       CAST(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS DECIMAL(14,2)) AS payment_amount,
       CASE WHEN status = 'refunded' THEN 'shipped' ELSE status END AS status
FROM user_order_log
WHERE date_time IS NOT NULL
"""

RETENTION_ORPHAN_ITEMS_SQL = f"""
SELECT r.item_id FROM ({F_CUSTOMER_RETENTION_SQL}) r
WHERE r.item_id IS NOT NULL AND r.item_id NOT IN (SELECT item_id FROM d_item WHERE item_id IS NOT NULL)
"""

CASCADE_ITEM_DELETE_SQL = f"""
SELECT r.* FROM ({F_CUSTOMER_RETENTION_SQL}) r
WHERE r.item_id IS NULL
   OR r.item_id NOT IN (SELECT item_id FROM d_item WHERE starts_with(item_name, 'LEGACY ') AND item_id IS NOT NULL)
"""


def fill_sql_dates(template: str, ds: dt.date = BUSINESS_DATE, cal_start: dt.date = CALENDAR_START,
                  cal_end: dt.date = CALENDAR_END) -> str:
    """Fill an expected-result SQL template with its dates."""
    return template.replace("{ds}", ds.isoformat()).replace("{cal_start}", cal_start.isoformat()).replace(
        "{cal_end}", cal_end.isoformat()).replace("{{ds}}", ds.isoformat())
