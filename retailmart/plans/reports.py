"""Reports and table-upkeep queries over the order and activity logs in a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.expressions import event_date, is_refund, signed_amount
from retailmart.operators.cleaning import dedup_keep_first, delete_date_range
from retailmart.operators.keys import conflicting_rows, cut_to_keys, skip_known_rows
from retailmart.plans.marts import BUSINESS_DATE, CATCH_UP_START
from retailmart.plans.staging import LOG_PARTITIONS
from retailmart.session import checkpoint_root, new_work_dir
from retailmart.sources.tables import read_table
from retailmart.sources.warehouse import Warehouse


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_order_log")


def day_grid(spark: SparkSession, start: dt.date, end: dt.date, name: str = "batch_date") -> DataFrame:
    """One row per day from ``start`` to ``end``."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def daily_revenue(orders: DataFrame, by: str) -> DataFrame:
    """Orders, refunds, units and net revenue per event day and ``by``; NULL ``by`` forms a group."""
    dated = orders.where(F.col("date_time").isNotNull())
    return dated.groupBy(event_date("date_time").alias("sale_date"), by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_refund("status")).alias("refunds"),
        F.sum("quantity").alias("units"),
        F.sum(signed_amount("payment_amount", "status")).alias("net_revenue"),
    )


def run_daily_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(_orders(spark, tables_dir), "city_id")


def run_daily_revenue_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(_orders(spark, tables_dir), "item_id")


def item_refund_rates(orders: DataFrame) -> DataFrame:
    """Share of refunded orders and refunded money per item over the whole log."""
    refund = is_refund("status")
    return orders.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(refund).alias("refunded_orders"),
        F.sum("payment_amount").alias("gross_amount"),
        F.sum(F.when(refund, F.col("payment_amount"))).alias("refunded_amount"),
    ).select(
        "item_id", "orders", "refunded_orders",
        (F.col("refunded_orders") / F.col("orders")).cast("double").alias("refund_rate"),
        "gross_amount", "refunded_amount",
    )


def run_item_refund_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_refund_rates(_orders(spark, tables_dir))


def off_date_rows(orders: DataFrame) -> DataFrame:
    """Increment rows dated on another day than their batch, by batch and day offset."""
    rows = orders.where(F.col("batch_date").isNotNull() & F.col("date_time").isNotNull())
    offset = F.datediff(event_date("date_time"), F.col("batch_date")).cast("int")
    return (
        rows.where(offset != 0)
        .groupBy("batch_date", offset.alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def run_off_date_increment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off_date_rows(_orders(spark, tables_dir))


def increment_sizes(spark: SparkSession, tables: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Rows per table and increment day, 0 for a day with no rows."""
    parts = []
    for name, df in tables.items():
        counts = (df.where(F.col("batch_date").between(F.lit(start), F.lit(end)))
                  .groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows")))
        grid = day_grid(spark, start, end)
        parts.append(
            grid.join(counts, "batch_date", "left")
            .select(F.lit(name).alias("table_name"), "batch_date",
                    F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_increment_sizes(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                        end: dt.date = BUSINESS_DATE) -> DataFrame:
    tables = {t: read_table(spark, tables_dir, t).select("batch_date")
              for t in ("user_order_log", "user_activity_log", "customer_research")}
    return increment_sizes(spark, tables, start, end)


def resent_rows(orders: DataFrame) -> DataFrame:
    """Order events delivered more than once: how often, in how many batches, and whether copies differ.

    Repeated keys are found first with a partially aggregated count and kept
    in the checkpoint folder; when they are few they are broadcast, so only
    the repeated rows are shuffled for the distinct aggregates.
    """
    keyed = orders.where(F.col("uniq_id").isNotNull())
    repeated = keyed.groupBy("uniq_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    checkpoint_root(orders.sparkSession)
    repeated = repeated.select("uniq_id").checkpoint(eager=True)
    content = [c for c in orders.columns if c not in ("id", "batch_date", "uniq_id")]
    rows = cut_to_keys(keyed, repeated, ["uniq_id"], repeated.count())
    if rows is keyed:
        rows = keyed.join(repeated, "uniq_id", "left_semi")
    return rows.groupBy("uniq_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        (F.count_distinct("batch_date") + F.max(F.col("batch_date").isNull().cast("int"))).cast("bigint")
        .alias("batches"),
        F.when(F.max(F.col("batch_date").isNull().cast("int")) == 1, F.lit(None).cast("date"))
        .otherwise(F.min("batch_date")).alias("first_batch"),
        (F.count_distinct(F.struct(*content)) > 1).alias("differs"),
    )


def run_resent_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_rows(_orders(spark, tables_dir))


def run_dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row per ``uniq_id`` (smallest id) within each delivered batch of the order log."""
    return dedup_keep_first(_orders(spark, tables_dir), "uniq_id", "id", within=["batch_date"])


def run_delete_date_range(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2026, 12, 20),
                          end: dt.date = dt.date(2026, 12, 22)) -> DataFrame:
    return delete_date_range(_orders(spark, tables_dir), start, end)


def run_skip_known_rows(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE) -> DataFrame:
    """Rows of the ``ds`` increment whose ``uniq_id`` is NULL or not in any earlier delivery."""
    orders = _orders(spark, tables_dir)
    earlier = orders.where(F.col("batch_date").isNull() | (F.col("batch_date") < F.lit(ds)))
    batch = orders.where(F.col("batch_date") == F.lit(ds))
    return skip_known_rows(batch, earlier, "uniq_id", batch_rows=batch.count())


def gate_batches(orders: DataFrame, spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Per daily batch: rows, rows repeating an earlier-delivered ``uniq_id``, and whether it may be appended.

    Each key's first delivery is found once (full extract first); a batch row
    conflicts when its key was first delivered in an earlier batch.  One pass
    decides every day, and days do not affect each other.
    """
    keyed = orders.where(F.col("uniq_id").isNotNull())
    batches = orders.where(F.col("batch_date").between(F.lit(start), F.lit(end)))
    batch_keys = batches.where(F.col("uniq_id").isNotNull()).select("uniq_id")
    keyed = cut_to_keys(keyed, batch_keys, ["uniq_id"], batch_keys.count())
    first = keyed.groupBy("uniq_id").agg(
        F.max(F.col("batch_date").isNull()).alias("in_full_extract"),
        F.min("batch_date").alias("first_batch"),
    )
    keyed_rows = batches.where(F.col("uniq_id").isNotNull())
    marked = keyed_rows.join(first, "uniq_id", "left").select(
        "batch_date",
        (F.col("in_full_extract") | (F.col("first_batch") < F.col("batch_date"))).alias("conflict"),
    ).unionByName(
        # Rows without a key never conflict; they skip the join instead of crowding one task.
        batches.where(F.col("uniq_id").isNull()).select("batch_date", F.lit(False).alias("conflict"))
    )
    per_day = marked.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("conflict"), F.lit(False))).alias("conflicts"),
    )
    return day_grid(spark, start, end).join(per_day, "batch_date", "left").select(
        "batch_date",
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce(F.col("conflicts"), F.lit(0).cast("bigint")).alias("conflicts"),
        (F.coalesce(F.col("conflicts"), F.lit(0)) == 0).alias("appended"),
    )


def run_gate_conflicting_batch(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                               end: dt.date = BUSINESS_DATE) -> DataFrame:
    return gate_batches(_orders(spark, tables_dir), spark, start, end)


def batch_may_append(batch: DataFrame, staged: DataFrame) -> bool:
    """True when no ``uniq_id`` of the batch is already staged, so the whole batch may be appended."""
    return conflicting_rows(batch, staged, "uniq_id").isEmpty()


def run_replace_day(spark: SparkSession, tables_dir: str, ds: dt.date = dt.date(2026, 12, 24),
                    warehouse: str | None = None) -> DataFrame:
    """The staged order log after replacing event day ``ds`` with that day's increment.

    Staging holds the deliveries before ``ds``; the day's partition is
    overwritten with the increment's rows dated ``ds`` and its off-date rows
    are written to their own batch leaves, so a second run changes nothing.
    """
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "replace-day"))
    orders = _orders(spark, tables_dir).withColumn("event_date", event_date("date_time"))
    staged = orders.where(F.col("batch_date").isNull() | (F.col("batch_date") < F.lit(ds)))
    wh.append("staging/user_order_log", staged, partition_by=LOG_PARTITIONS)
    batch = orders.where(F.col("batch_date") == F.lit(ds))
    replace_day(wh, "staging/user_order_log", batch, ds)
    replace_day(wh, "staging/user_order_log", batch, ds)
    out = wh.read("staging/user_order_log")
    return out.select(*[c for c in _orders(spark, tables_dir).columns])


def replace_day(wh: Warehouse, table: str, batch: DataFrame, ds: dt.date) -> int:
    """Make a day's load repeatable: replace event day ``ds`` with the batch's rows of that day.

    The batch's other rows go to their own ``(event_date, batch_date)`` leaves,
    which a rerun overwrites rather than duplicates.  Returns the batch rows written.
    """
    materialized = batch.checkpoint(eager=True)
    same_day = materialized.where(F.col("event_date") == F.lit(ds)).drop("event_date")
    same_day.write.mode("overwrite").partitionBy("batch_date").parquet(f"{wh.path(table)}/event_date={ds.isoformat()}")
    others = materialized.where(F.col("event_date").isNull() | (F.col("event_date") != F.lit(ds)))
    wh.overwrite_partitions(table, others, LOG_PARTITIONS)
    return materialized.count()


def latest_research(research: DataFrame) -> DataFrame:
    """Reported units and amount per (day, city) from the latest delivery that reported them.

    Deliveries run from the full extract to the latest batch date; a corrected
    resend replaces earlier figures and exact repeats within a delivery count once.
    """
    rows = research.where(F.col("research_date").isNotNull() & F.col("city_id").isNotNull())
    delivery = F.struct(F.when(F.col("batch_date").isNull(), 0).otherwise(1).alias("later"),
                        F.col("batch_date").alias("day"))
    ranked = rows.withColumn("_delivery", delivery)
    latest = ranked.groupBy("research_date", "city_id").agg(F.max("_delivery").alias("_latest"))
    kept = (ranked.join(latest, ["research_date", "city_id"])
            .where(F.col("_delivery").eqNullSafe(F.col("_latest")))
            .select("research_date", "city_id", "sales_qty", "sales_amt").distinct())
    return kept.groupBy("research_date", "city_id").agg(
        F.sum("sales_qty").alias("research_qty"),
        F.sum("sales_amt").alias("research_amt"),
    )


def orders_once(orders: DataFrame) -> DataFrame:
    """Each order event once: its first delivered row (full extract, then batch date, then id)."""
    full_first = F.when(F.col("batch_date").isNull(), 0).otherwise(1)
    keyed = dedup_keep_first(orders.where(F.col("uniq_id").isNotNull()).withColumn("_full", full_first),
                             "uniq_id", ["_full", "batch_date", "id"]).drop("_full")
    return keyed.unionByName(orders.where(F.col("uniq_id").isNull()))


def research_vs_orders(research: DataFrame, orders: DataFrame) -> DataFrame:
    """Market-research sales per day and city beside the order log's own units and net revenue.

    A full outer join on (day, city): days a city reported without orders and
    orders no research covered both appear.  Gaps are research minus orders.
    """
    reported = latest_research(research).withColumnRenamed("research_date", "sale_date")
    actual = (orders_once(orders).where(F.col("date_time").isNotNull() & F.col("city_id").isNotNull())
              .groupBy(event_date("date_time").alias("sale_date"), "city_id")
              .agg(F.sum("quantity").alias("order_units"),
                   F.sum(signed_amount("payment_amount", "status")).alias("order_net_revenue")))
    joined = reported.join(actual, ["sale_date", "city_id"], "full_outer")
    return joined.select(
        "sale_date", "city_id", "research_qty", "research_amt", "order_units", "order_net_revenue",
        (F.col("research_qty") - F.col("order_units")).alias("units_gap"),
        (F.col("research_amt") - F.col("order_net_revenue")).alias("amount_gap"),
    )


def run_research_vs_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return research_vs_orders(read_table(spark, tables_dir, "customer_research"), _orders(spark, tables_dir))


# Expected results as DuckDB SQL over views named after the tables; the tests
# compare each query with its statement.
DAILY_REVENUE_BY_CITY_SQL = """
SELECT CAST(date_time AS DATE) AS sale_date, city_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'refunded') AS refunds, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS DECIMAL(24,2)) AS net_revenue
FROM user_order_log WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

DAILY_REVENUE_BY_ITEM_SQL = DAILY_REVENUE_BY_CITY_SQL.replace("city_id", "item_id")

ITEM_REFUND_RATES_SQL = """
SELECT item_id, count(*) AS orders, count(*) FILTER (WHERE status = 'refunded') AS refunded_orders,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / count(*) AS refund_rate,
       CAST(sum(payment_amount) AS DECIMAL(24,2)) AS gross_amount,
       CAST(sum(payment_amount) FILTER (WHERE status = 'refunded') AS DECIMAL(24,2)) AS refunded_amount
FROM user_order_log GROUP BY item_id
"""

OFF_DATE_INCREMENT_ROWS_SQL = """
SELECT batch_date, CAST(CAST(date_time AS DATE) - batch_date AS INTEGER) AS day_offset, count(*) AS rows
FROM user_order_log
WHERE batch_date IS NOT NULL AND date_time IS NOT NULL AND CAST(date_time AS DATE) <> batch_date
GROUP BY 1, 2
"""

INCREMENT_SIZES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS batch_date FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
t AS (SELECT 'user_order_log' AS table_name, batch_date FROM user_order_log
      UNION ALL SELECT 'user_activity_log', batch_date FROM user_activity_log
      UNION ALL SELECT 'customer_research', batch_date FROM customer_research),
names AS (SELECT * FROM (VALUES ('user_order_log'), ('user_activity_log'), ('customer_research')) v(table_name))
SELECT n.table_name, d.batch_date,
       (SELECT count(*) FROM t WHERE t.table_name = n.table_name AND t.batch_date = d.batch_date) AS rows
FROM names n, days d
"""

RESENT_ORDER_ROWS_SQL = """
SELECT uniq_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT coalesce(CAST(batch_date AS VARCHAR), 'full')) AS batches,
       CASE WHEN bool_or(batch_date IS NULL) THEN NULL ELSE min(batch_date) END AS first_batch,
       count(DISTINCT (date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
                       quantity, payment_amount, status)) > 1 AS differs
FROM user_order_log WHERE uniq_id IS NOT NULL
GROUP BY uniq_id HAVING count(*) > 1
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, uniq_id ORDER BY id) AS rn FROM user_order_log
) WHERE rn = 1
"""

DELETE_DATE_RANGE_SQL = """
SELECT * FROM user_order_log
WHERE date_time IS NULL OR CAST(date_time AS DATE) < DATE '{start}' OR CAST(date_time AS DATE) > DATE '{end}'
"""

SKIP_KNOWN_ROWS_SQL = """
SELECT * FROM user_order_log b
WHERE b.batch_date = DATE '{ds}'
  AND (b.uniq_id IS NULL OR NOT EXISTS (
      SELECT 1 FROM user_order_log s
      WHERE (s.batch_date IS NULL OR s.batch_date < DATE '{ds}') AND s.uniq_id = b.uniq_id))
"""

GATE_CONFLICTING_BATCH_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS batch_date FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
marked AS (
    SELECT b.batch_date,
           b.uniq_id IS NOT NULL AND EXISTS (
               SELECT 1 FROM user_order_log e
               WHERE (e.batch_date IS NULL OR e.batch_date < b.batch_date) AND e.uniq_id = b.uniq_id) AS conflict
    FROM user_order_log b WHERE b.batch_date IS NOT NULL
)
SELECT d.batch_date,
       (SELECT count(*) FROM marked m WHERE m.batch_date = d.batch_date) AS rows,
       (SELECT count(*) FROM marked m WHERE m.batch_date = d.batch_date AND m.conflict) AS conflicts,
       (SELECT count(*) FROM marked m WHERE m.batch_date = d.batch_date AND m.conflict) = 0 AS appended
FROM days d
"""

REPLACE_DAY_SQL = """
SELECT * FROM user_order_log
WHERE (batch_date IS NULL OR batch_date < DATE '{ds}')
  AND (date_time IS NULL OR CAST(date_time AS DATE) <> DATE '{ds}')
UNION ALL
SELECT * FROM user_order_log WHERE batch_date = DATE '{ds}'
"""


def fill_dates(sql: str, **dates: dt.date) -> str:
    """Fill an expected-result SQL template's ``{name}`` date placeholders."""
    for name, value in dates.items():
        sql = sql.replace("{" + name + "}", value.isoformat())
    return sql

RESEARCH_VS_ORDERS_SQL = """
WITH r AS (
    SELECT * FROM customer_research WHERE research_date IS NOT NULL AND city_id IS NOT NULL
), latest AS (
    SELECT research_date, city_id, bool_or(batch_date IS NOT NULL) AS later, max(batch_date) AS last_day
    FROM r GROUP BY 1, 2
), reported AS (
    SELECT research_date AS sale_date, city_id, sum(sales_qty) AS research_qty, sum(sales_amt) AS research_amt
    FROM (SELECT DISTINCT r.research_date, r.city_id, r.sales_qty, r.sales_amt
          FROM r JOIN latest l USING (research_date, city_id)
          WHERE (NOT l.later AND r.batch_date IS NULL) OR (l.later AND r.batch_date = l.last_day)) d
    GROUP BY 1, 2
), once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY batch_date NULLS FIRST, id) AS rn
                   FROM user_order_log WHERE uniq_id IS NOT NULL) WHERE rn = 1
    UNION ALL
    SELECT *, 1 FROM user_order_log WHERE uniq_id IS NULL
), actual AS (
    SELECT CAST(date_time AS DATE) AS sale_date, city_id, sum(quantity) AS order_units,
           sum(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS order_net_revenue
    FROM once WHERE date_time IS NOT NULL AND city_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(r.sale_date, a.sale_date) AS sale_date, coalesce(r.city_id, a.city_id) AS city_id,
       CAST(r.research_qty AS BIGINT) AS research_qty, CAST(r.research_amt AS DECIMAL(24,2)) AS research_amt,
       CAST(a.order_units AS BIGINT) AS order_units, CAST(a.order_net_revenue AS DECIMAL(24,2)) AS order_net_revenue,
       CAST(r.research_qty - a.order_units AS BIGINT) AS units_gap,
       CAST(r.research_amt - a.order_net_revenue AS DECIMAL(25,2)) AS amount_gap
FROM reported r FULL OUTER JOIN actual a ON r.sale_date = a.sale_date AND r.city_id = a.city_id
"""
