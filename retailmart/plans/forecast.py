"""Which customers will order again next month, learned from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.expressions import event_date, in_day, timestamp_at
from retailmart.session import new_work_dir
from retailmart.sources.tables import read_table

FEATURES = ["log_days", "log_recency", "log_age", "log_last_month", "log_last_quarter", "log_rate"]
FORECAST_START = dt.date(2026, 12, 1)


def order_habits(orders: DataFrame, until: dt.date) -> DataFrame:
    """One row per customer with an order before ``until``: how often, how lately and since when they order.

    Only rows dated before ``until`` count.  Days with an order are counted rather than rows, so that orders
    sent again change nothing.
    """
    past = orders.where(F.col("customer_id").isNotNull() & (F.col("date_time") < timestamp_at(until)))
    ago = F.date_diff(F.lit(until), "day")
    days = past.select("customer_id", event_date("date_time").alias("day")).distinct()
    seen = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"), F.min(ago).alias("recency"), F.max(ago).alias("age"),
        F.count_if(ago <= 30).alias("last_month"), F.count_if(ago <= 90).alias("last_quarter"))
    logs = [F.log1p(c).alias(f"log_{c}") for c in ("days", "recency", "age", "last_month", "last_quarter")]
    return seen.select("customer_id", *logs, F.log(F.col("days") / (F.col("age") + 30)).alias("log_rate"))


def train(orders: DataFrame, until: dt.date, folder: str, days: int = 30) -> PipelineModel:
    """Learn who came back in the ``days`` before ``until`` from the habits before those; later rows are never read.

    The model is saved in ``folder``, which must not exist yet, and returned as loaded from there: a freshly
    fitted one holds on to its training session, which Spark cannot send to tasks.
    """
    start = until - dt.timedelta(days=days)
    back = (orders.where(in_day("date_time", start, until - dt.timedelta(days=1)))
            .select("customer_id").distinct().withColumn("returned", F.lit(1.0)))
    examples = order_habits(orders, start).join(back, "customer_id", "left").fillna(0.0, ["returned"])
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LogisticRegression(labelCol="returned", regParam=1e-3, maxIter=50)]
    Pipeline(stages=steps).fit(examples).write().save(folder)
    return PipelineModel.load(folder)


def forecast_returns(orders: DataFrame, model: PipelineModel, until: dt.date) -> DataFrame:
    """Each known customer's probability of ordering within the month after ``until``."""
    scored = model.transform(order_habits(orders, until))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("return_probability"))


def run_return_forecast(spark: SparkSession, tables_dir: str, until: dt.date = FORECAST_START,
                        model_dir: str | None = None) -> DataFrame:
    """Train on the order log before ``until``, save the model, and score every customer with the saved one."""
    orders = read_table(spark, tables_dir, "user_order_log").select("customer_id", "date_time")
    return forecast_returns(orders, train(orders, until, model_dir or new_work_dir(spark, "return-model")), until)
