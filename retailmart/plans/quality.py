"""Quality checks over the tables in a folder, and the checked initial load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators import quality as Q
from retailmart.plans import staging as ST
from retailmart.plans.marts import BUSINESS_DATE, CATCH_UP_START
from retailmart.schemas import DQ_CHECKS_RESULTS_COLUMNS, struct_of
from retailmart.session import new_work_dir
from retailmart.sources.tables import read_table
from retailmart.sources.warehouse import Warehouse

LOGS = ("user_order_log", "user_activity_log")
INCREMENT_TABLES = ["customer_research", "user_order_log", "user_activity_log"]
DQ_LOG = "staging/dq_checks_results"
DQ_LOG_SCHEMA = struct_of(DQ_CHECKS_RESULTS_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_to_log(wh: Warehouse, checks: DataFrame, run_date: dt.date | None) -> int:
    """Append check outcomes, passes and failures alike, to the check log; earlier rows are never rewritten."""
    return wh.append(DQ_LOG, Q.log_rows(checks, run_date))


def _logged(spark: SparkSession, checks: DataFrame, run_date: dt.date, warehouse: str | None) -> DataFrame:
    """The outcomes, computed once, after appending them to the check log."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "checks"))
    outcomes = checks.checkpoint(eager=True)
    append_to_log(wh, outcomes, run_date)
    return outcomes


def run_customer_null_checks(spark: SparkSession, tables_dir: str, run_date: dt.date = BUSINESS_DATE,
                             warehouse: str | None = None) -> DataFrame:
    """Rows without a customer in each log; the outcomes are appended to the check log."""
    checks = _union([Q.null_check(read_table(spark, tables_dir, t), t) for t in LOGS])
    return _logged(spark, checks, run_date, warehouse)


def run_distinct_customer_checks(spark: SparkSession, tables_dir: str, run_date: dt.date = BUSINESS_DATE,
                                 warehouse: str | None = None) -> DataFrame:
    """Distinct customers in each log against the expected count; the outcomes are appended to the check log."""
    checks = _union([Q.distinct_count_check(read_table(spark, tables_dir, t), t) for t in LOGS])
    return _logged(spark, checks, run_date, warehouse)


def run_approx_distinct_customer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([Q.approx_distinct_count(read_table(spark, tables_dir, t), t) for t in LOGS])


def approx_item_buyers_daily(orders: DataFrame) -> DataFrame:
    """Distinct buyers per day and item, counted exactly: a sketch can be far off for a group of few buyers."""
    rows = orders.where(F.col("date_time").isNotNull() & F.col("item_id").isNotNull()
                        & F.col("customer_id").isNotNull())
    return rows.groupBy(F.col("date_time").cast("date").alias("sale_date"), "item_id").agg(
        F.count_distinct("customer_id").cast("double").alias("approx_buyers"))


def run_approx_item_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_item_buyers_daily(read_table(spark, tables_dir, "user_order_log"))


def run_dq_result_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "dq_checks_results")
    return Q.range_check(log, "dq_checks_results", "dq_check_result", "dq_check_result_range")


def run_failed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.failed_checks(read_table(spark, tables_dir, "dq_checks_results"))


def run_dq_check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_summary(read_table(spark, tables_dir, "dq_checks_results"))


def run_source_arrival_check(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                             end: dt.date = BUSINESS_DATE, warehouse: str | None = None) -> DataFrame:
    """Arrival of each expected increment file per day, appended to the check log."""
    listing = read_table(spark, tables_dir, "extract_files")
    checks = Q.source_arrival_check(listing, Q.expected_files(spark, INCREMENT_TABLES, start, end))
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "arrival"))
    # Each outcome is logged at midnight of the increment day it checks.
    wh.append(DQ_LOG, checks.select("table_name", "dq_check_name",
                                    F.col("batch_date").cast("timestamp_ntz").alias("datetime"), "dq_check_result"))
    return checks


def run_log_check_results(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2027, 1, 1),
                          warehouse: str | None = None) -> DataFrame:
    """The check log after appending the day's null and distinct-customer outcomes of both logs."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "check-log"))
    wh.append(DQ_LOG, read_table(spark, tables_dir, "dq_checks_results"))
    checks = _union([Q.customer_checks(read_table(spark, tables_dir, t), t) for t in LOGS])
    append_to_log(wh, checks, run_date)
    return wh.read(DQ_LOG, DQ_LOG_SCHEMA)


def checked_load(spark: SparkSession, tables_dir: str, wh: Warehouse, run_date: dt.date) -> DataFrame:
    """Initial load followed by arrival, null and distinct-customer checks, all logged.

    Checks run after the load and never undo it.  Returns the logged rows of this run.
    """
    listing = read_table(spark, tables_dir, "extract_files")
    arrival = Q.full_extract_arrival_check(listing, spark, INCREMENT_TABLES)
    ST.initial_load(spark, tables_dir, wh)
    staged_checks = [Q.customer_checks(ST.read_staged(wh, t), t) for t in LOGS]
    checks = _union([arrival] + staged_checks)
    rows = Q.log_rows(checks, run_date).checkpoint(eager=True)
    wh.append(DQ_LOG, rows)
    return rows


def run_checked_load(spark: SparkSession, tables_dir: str, run_date: dt.date = CATCH_UP_START,
                     warehouse: str | None = None) -> DataFrame:
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "checked-load"))
    checked_load(spark, tables_dir, wh, run_date)
    return wh.read(DQ_LOG, DQ_LOG_SCHEMA)


def run_initial_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows staged per table by one initial load of the four full extracts."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "initial-load"))
    counts = ST.initial_load(spark, tables_dir, wh)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows_staged bigint")


def _staged_full(spark: SparkSession, tables_dir: str, source: str, warehouse: str | None) -> DataFrame:
    wh = Warehouse(spark, warehouse or new_work_dir(spark, f"stage-{source}"))
    ST.initial_load(spark, tables_dir, wh, (source,))
    return ST.read_staged(wh, source).select(*ST.staged_columns(source))


def run_stage_order_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return _staged_full(spark, tables_dir, "user_order_log", warehouse)


def run_stage_activity_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return _staged_full(spark, tables_dir, "user_activity_log", warehouse)


def run_stage_customer_research(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return _staged_full(spark, tables_dir, "customer_research", warehouse)


def run_stage_price_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return _staged_full(spark, tables_dir, "price_log", warehouse)


# Expected results as DuckDB SQL over views named after the tables; the tests
# compare each query with its statement.
CUSTOMER_NULL_CHECKS_SQL = """
SELECT t AS table_name, t || '_isNull' AS dq_check_name, n AS observed,
       CAST(CASE WHEN n = 0 THEN 0 ELSE 1 END AS DECIMAL(8,2)) AS dq_check_result
FROM (SELECT 'user_order_log' AS t, count(*) FILTER (WHERE customer_id IS NULL) AS n FROM user_order_log
      UNION ALL
      SELECT 'user_activity_log', count(*) FILTER (WHERE customer_id IS NULL) FROM user_activity_log)
"""

DISTINCT_CUSTOMER_CHECKS_SQL = """
SELECT t AS table_name, 'check_row_count_' || t AS dq_check_name, n AS observed,
       CAST(CASE WHEN n BETWEEN 2.7 AND 3.3 THEN 0 ELSE 1 END AS DECIMAL(8,2)) AS dq_check_result
FROM (SELECT 'user_order_log' AS t, count(DISTINCT customer_id) AS n FROM user_order_log
      UNION ALL
      SELECT 'user_activity_log', count(DISTINCT customer_id) FROM user_activity_log)
"""

DQ_RESULT_RANGE_CHECK_SQL = """
SELECT 'dq_checks_results' AS table_name, 'dq_check_result_range' AS dq_check_name, n AS observed,
       CAST(CASE WHEN n = 0 THEN 0 ELSE 1 END AS DECIMAL(8,2)) AS dq_check_result
FROM (SELECT count(*) FILTER (WHERE dq_check_result < 0 OR dq_check_result > 1) AS n FROM dq_checks_results)
"""

FAILED_CHECKS_SQL = """
SELECT * FROM dq_checks_results WHERE dq_check_result = 1
"""

DQ_CHECK_SUMMARY_SQL = """
SELECT table_name, dq_check_name, count(*) AS runs, count(DISTINCT CAST(datetime AS DATE)) AS run_days,
       count(*) FILTER (WHERE dq_check_result = 1) AS failures,
       count(*) FILTER (WHERE dq_check_result < 0 OR dq_check_result > 1) AS out_of_range,
       count(*) FILTER (WHERE dq_check_result IS NULL) AS missing,
       max(datetime) FILTER (WHERE dq_check_result = 1) AS last_failure
FROM dq_checks_results GROUP BY table_name, dq_check_name
"""

SOURCE_ARRIVAL_CHECK_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS batch_date FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
names AS (SELECT * FROM (VALUES ('customer_research'), ('user_order_log'), ('user_activity_log')) v(table_name))
SELECT d.batch_date, n.table_name, 'file_sensor' AS dq_check_name,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM extract_files f WHERE f.batch_date = d.batch_date
                                AND f.file_name = n.table_name || '_inc.csv' AND f.length > 0)
                 THEN 0 ELSE 1 END AS DECIMAL(8,2)) AS dq_check_result
FROM days d, names n
"""

LOG_CHECK_RESULTS_SQL = f"""
SELECT table_name, dq_check_name, datetime, dq_check_result FROM dq_checks_results
UNION ALL
SELECT table_name, dq_check_name, TIMESTAMP '{{run_date}} 00:00:00', dq_check_result FROM ({CUSTOMER_NULL_CHECKS_SQL})
UNION ALL
SELECT table_name, dq_check_name, TIMESTAMP '{{run_date}} 00:00:00', dq_check_result FROM ({DISTINCT_CUSTOMER_CHECKS_SQL})
"""

APPROX_DISTINCT_CUSTOMER_EXACT_SQL = """
SELECT 'user_order_log' AS table_name, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers FROM user_order_log
UNION ALL
SELECT 'user_activity_log', CAST(count(DISTINCT customer_id) AS DOUBLE) FROM user_activity_log
"""

APPROX_ITEM_BUYERS_DAILY_EXACT_SQL = """
SELECT CAST(date_time AS DATE) AS sale_date, item_id, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_buyers
FROM user_order_log
WHERE date_time IS NOT NULL AND item_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2
"""

_FIRST_ORDER_ROWS = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY id) AS rn
    FROM user_order_log WHERE batch_date IS NULL) WHERE rn = 1
"""

_FIRST_ACTIVITY_ROWS = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY id) AS rn
    FROM user_activity_log WHERE batch_date IS NULL) WHERE rn = 1
"""

STAGE_ORDER_LOG_SQL = f"""
SELECT uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity, payment_amount, status
FROM ({_FIRST_ORDER_ROWS}) f
"""

STAGE_ACTIVITY_LOG_SQL = f"""
SELECT uniq_id, date_time, customer_id, action FROM ({_FIRST_ACTIVITY_ROWS}) f
"""

STAGE_CUSTOMER_RESEARCH_SQL = """
SELECT research_date, city_id, sales_qty, sales_amt FROM customer_research WHERE batch_date IS NULL
"""

STAGE_PRICE_LOG_SQL = """
SELECT item_name, price FROM price_log
"""

INITIAL_LOAD_SQL = f"""
SELECT 'customer_research' AS table_name, (SELECT count(*) FROM customer_research WHERE batch_date IS NULL) AS rows_staged
UNION ALL SELECT 'price_log', (SELECT count(*) FROM price_log)
UNION ALL SELECT 'user_activity_log', (SELECT count(*) FROM ({_FIRST_ACTIVITY_ROWS}) a)
UNION ALL SELECT 'user_order_log', (SELECT count(*) FROM ({_FIRST_ORDER_ROWS}) o)
"""

CHECKED_LOAD_SQL = f"""
WITH sensor AS (
    SELECT t AS table_name, 'file_sensor' AS dq_check_name,
           EXISTS (SELECT 1 FROM extract_files f WHERE f.file_name = t || '.csv' AND f.batch_date IS NULL
                   AND f.length > 0) AS passed
    FROM (VALUES ('customer_research'), ('user_order_log'), ('user_activity_log')) v(t)
), orders AS (SELECT * FROM ({_FIRST_ORDER_ROWS}) o), activity AS (SELECT * FROM ({_FIRST_ACTIVITY_ROWS}) a),
checks AS (
    SELECT * FROM sensor
    UNION ALL SELECT 'user_order_log', 'user_order_log_isNull',
                     (SELECT count(*) FROM orders WHERE customer_id IS NULL) = 0
    UNION ALL SELECT 'user_activity_log', 'user_activity_log_isNull',
                     (SELECT count(*) FROM activity WHERE customer_id IS NULL) = 0
    UNION ALL SELECT 'user_order_log', 'check_row_count_user_order_log',
                     (SELECT count(DISTINCT customer_id) FROM orders) BETWEEN 2.7 AND 3.3
    UNION ALL SELECT 'user_activity_log', 'check_row_count_user_activity_log',
                     (SELECT count(DISTINCT customer_id) FROM activity) BETWEEN 2.7 AND 3.3
)
SELECT table_name, dq_check_name, TIMESTAMP '{{run_date}} 00:00:00' AS datetime,
       CAST(CASE WHEN passed THEN 0 ELSE 1 END AS DECIMAL(8,2)) AS dq_check_result
FROM checks
"""
