"""The forecast ranks customers who came back above those who did not, and sees nothing of the month it forecasts."""

import pytest
from pyspark.sql import functions as F

from retailmart.functions.expressions import timestamp_at
from retailmart.plans import forecast
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model") / "returns")
    return forecast.run_return_forecast(spark, tables_dir("sf0.01"), model_dir=folder).toPandas()


def test_forecast_on_the_month_that_followed(spark, scored):
    orders = spark.read.parquet(f"{tables_dir('sf0.01')}/user_order_log.parquet")
    later = orders.where("date_time >= '2026-12-01' and date_time < '2027-01-01'").select("customer_id").distinct()
    back = scored.customer_id.isin({r[0] for r in later.collect()})
    ranks, n = scored.return_probability.rank(), back.sum()
    right_pairs = (ranks[back].sum() - n * (n + 1) / 2) / (n * (~back).sum())
    assert right_pairs >= 0.75
    assert abs(scored.return_probability.mean() - back.mean()) < 0.1


def test_later_and_undated_rows_change_no_score(spark, scored, tmp_path):
    orders = spark.read.parquet(f"{tables_dir('sf0.01')}/user_order_log.parquet").select("customer_id", "date_time")
    past = orders.where(F.col("date_time") < timestamp_at(forecast.FORECAST_START))
    model = forecast.train(past, forecast.FORECAST_START, str(tmp_path / "model"))
    again = forecast.forecast_returns(past, model, forecast.FORECAST_START)
    own = dict(zip(scored.customer_id, scored.return_probability))
    assert {r.customer_id: pytest.approx(r.return_probability, abs=1e-6) for r in again.collect()} == own
