"""What customers do over time: weekly cohorts, the action before each order, prices paid, and the names items carried."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.functions.expressions import event_date, signed_amount
from retailmart.sources.tables import read_table


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a week, how many order again in each later week.

    Weeks begin on Monday.  Rows are reduced to one per customer and week before anything is compared, so a
    bulk buyer costs no more than a row a week.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
    monday = F.next_day(F.date_sub(event_date("date_time"), 7), "Mon")
    weeks = dated.select("customer_id", monday.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("customer_id"))
    since = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = weeks.withColumn("cohort_week", first).groupBy("cohort_week", since.alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_week", "weeks_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"))


def first_deliveries(orders: DataFrame) -> DataFrame:
    """Each order event once, as first delivered; rows without a ``uniq_id`` once per source id."""
    event = Window.partitionBy("uniq_id", F.when(F.col("uniq_id").isNull(), F.col("id")))
    order = event.orderBy(F.col("batch_date").asc_nulls_first(), "id")
    return orders.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")


def orders_with_last_action(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """``orders`` with ``last``: the customer's latest action (time, id, name) at or before the order's time.

    Orders and actions of one customer and day are put in one sequence.  An order without an action on its own
    day takes the latest of the days before, which are first reduced to one row each, so no sort holds
    all that a busy customer ever did.
    """
    action = F.struct(F.col("date_time").alias("at"), F.col("id").alias("id"), F.col("action").alias("action"))
    actions = activity.where("customer_id is not null and date_time is not null and action is not null").select(
        "customer_id", "date_time", "id", action.alias("seen"), F.lit(False).alias("is_order"))
    events = actions.unionByName(orders.withColumn("is_order", F.lit(True)), allowMissingColumns=True)
    events = events.withColumn("day", event_date("date_time"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("date_time", "is_order", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("today", F.last("seen", ignorenulls=True).over(so_far)).where("is_order")
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("customer_id", "day").agg(F.max("seen").alias("latest")).select(
        "customer_id", "day", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    return placed.join(carried, ["customer_id", "day"]).select(
        *orders.columns, F.coalesce("today", "before").alias("last"))


def orders_by_last_action(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Orders, customers and net revenue by the site action that came last before each order."""
    known = first_deliveries(orders).where("customer_id is not null and date_time is not null")
    followed = orders_with_last_action(known.select("id", "customer_id", "date_time", "payment_amount", "status"), activity)
    hours = F.expr("CAST(CAST(date_time - last.at AS INTERVAL SECOND) AS DECIMAL(18,6))").cast("double") / 3600
    return followed.groupBy(F.col("last.action").alias("action")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(signed_amount()).cast("decimal(24,2)").alias("net_revenue"),
        F.avg(hours).alias("mean_hours"),
    )


def orders_off_price(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Per item name, the orders paid below and above its listed prices, and the money missed by those below.

    Names are compared in lower case without outer spaces.  Orders of an item that agree in quantity and payment
    are counted first, so a best-seller meets its prices in few rows.  A name without a listed price has nothing
    to compare with, which shows as NULL.
    """
    name = F.lower(F.trim("item_name")).alias("item_name")
    listed = prices.where("item_name is not null and price > 0").groupBy(name).agg(
        F.min("price").cast("decimal(14,2)").alias("lowest_price"),
        F.max("price").cast("decimal(14,2)").alias("highest_price"))
    sold = first_deliveries(orders).where("item_name is not null and payment_amount is not null and quantity > 0")
    payments = sold.groupBy(name, "quantity", "payment_amount").agg(F.count(F.lit(1)).alias("times"))
    missed = F.col("quantity") * F.col("lowest_price") - F.col("payment_amount")
    excess = F.col("payment_amount") - F.col("quantity") * F.col("highest_price")
    has_price = F.col("lowest_price").isNotNull()

    def total(value, condition):
        return F.sum(F.when(condition, value).when(has_price, 0))

    return payments.join(listed, "item_name", "left").groupBy("item_name", "lowest_price", "highest_price").agg(
        F.sum("times").alias("orders"),
        total(F.col("times"), missed > 0).alias("below_list"),
        total(F.col("times"), excess > 0).alias("above_list"),
        total((missed * F.col("times")).cast("decimal(24,2)"), missed > 0).cast("decimal(24,2)").alias("shortfall"),
    )


def item_name_history(orders: DataFrame) -> DataFrame:
    """Every name an item has carried, with the time from which and until which it did.

    Names are compared in lower case without outer spaces.  Each day is first reduced to its changes of name,
    so a best-selling item's whole history is never sorted at once.
    """
    name = F.lower(F.trim("item_name"))
    named = orders.where("item_id is not null and item_name is not null and date_time is not null")
    moments = named.groupBy("item_id", "date_time").agg(F.max_by(name, "id").alias("item_name"))
    within_day = Window.partitionBy("item_id", event_date("date_time")).orderBy("date_time")
    over_all = Window.partitionBy("item_id").orderBy("date_time")
    runs = moments
    for window in (within_day, over_all):
        runs = (runs.withColumn("_before", F.lag("item_name").over(window))
                .where(~F.col("_before").eqNullSafe(F.col("item_name"))).drop("_before"))
    return runs.select("item_id", "item_name", F.col("date_time").alias("valid_from"),
                       F.lead("date_time").over(over_all).alias("valid_to"))


def run_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohorts(read_table(spark, tables_dir, "user_order_log"))


def run_orders_by_last_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_by_last_action(read_table(spark, tables_dir, "user_order_log"),
                                 read_table(spark, tables_dir, "user_activity_log"))


def run_orders_off_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_off_price(read_table(spark, tables_dir, "user_order_log"), read_table(spark, tables_dir, "price_log"))


def run_item_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_name_history(read_table(spark, tables_dir, "user_order_log"))


# Expected results as DuckDB SQL over views named after the tables; the tests
# compare each query with its statement.
CUSTOMER_COHORTS_SQL = """
WITH o AS (
    SELECT customer_id, CAST(date_trunc('week', date_time) AS DATE) AS week FROM user_order_log
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
), c AS (SELECT customer_id, min(week) AS cohort_week FROM o GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_customers FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_customers AS retention_rate
FROM o JOIN c USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_customers
"""

ORDERS_BY_LAST_ACTION_SQL = """
WITH o AS (
    SELECT * FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id, CASE WHEN uniq_id IS NULL THEN id END
                               ORDER BY batch_date NULLS FIRST, id) = 1
), a AS (
    SELECT customer_id, date_time AS acted_at, max_by(action, id) AS action FROM user_activity_log
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL AND action IS NOT NULL GROUP BY ALL
)
SELECT action, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       CAST(sum(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS DECIMAL(24,2)) AS net_revenue,
       avg(date_diff('microsecond', acted_at, date_time) / 3.6e9) AS mean_hours
FROM o ASOF LEFT JOIN a ON o.customer_id = a.customer_id AND o.date_time >= a.acted_at
WHERE o.customer_id IS NOT NULL AND o.date_time IS NOT NULL
GROUP BY action
"""

ORDERS_OFF_PRICE_SQL = """
WITH o AS (
    SELECT lower(trim(item_name, ' ')) AS item_name, quantity, payment_amount FROM (
        SELECT * FROM user_order_log
        QUALIFY row_number() OVER (PARTITION BY uniq_id, CASE WHEN uniq_id IS NULL THEN id END
                                   ORDER BY batch_date NULLS FIRST, id) = 1)
    WHERE item_name IS NOT NULL AND payment_amount IS NOT NULL AND quantity > 0
), p AS (
    SELECT lower(trim(item_name, ' ')) AS item_name, CAST(min(price) AS DECIMAL(14,2)) AS lowest_price,
           CAST(max(price) AS DECIMAL(14,2)) AS highest_price
    FROM price_log WHERE item_name IS NOT NULL AND price > 0 GROUP BY 1
)
SELECT item_name, any_value(lowest_price) AS lowest_price, any_value(highest_price) AS highest_price,
       count(*) AS orders,
       CASE WHEN any_value(lowest_price) IS NOT NULL
            THEN count(*) FILTER (payment_amount < quantity * lowest_price) END AS below_list,
       CASE WHEN any_value(lowest_price) IS NOT NULL
            THEN count(*) FILTER (payment_amount > quantity * highest_price) END AS above_list,
       CAST(CASE WHEN any_value(lowest_price) IS NOT NULL
            THEN coalesce(sum(quantity * lowest_price - payment_amount)
                          FILTER (payment_amount < quantity * lowest_price), 0) END AS DECIMAL(24,2)) AS shortfall
FROM o LEFT JOIN p USING (item_name) GROUP BY item_name
"""

ITEM_NAME_HISTORY_SQL = """
WITH m AS (
    SELECT item_id, date_time, lower(trim(max_by(item_name, id), ' ')) AS item_name FROM user_order_log
    WHERE item_id IS NOT NULL AND item_name IS NOT NULL AND date_time IS NOT NULL GROUP BY item_id, date_time
), runs AS (
    SELECT * FROM m QUALIFY item_name IS DISTINCT FROM lag(item_name) OVER (PARTITION BY item_id ORDER BY date_time)
)
SELECT item_id, item_name, date_time AS valid_from,
       lead(date_time) OVER (PARTITION BY item_id ORDER BY date_time) AS valid_to
FROM runs
"""
