"""CSV extracts bind by header name and keep text exactly."""

import datetime as dt

import pytest

from retailmart.operators.quality import column_profile
from retailmart.plans.jobs import catch_up_from_csv
from retailmart.plans.staging import read_staged
from retailmart.schemas import SOURCE_COLUMNS
from retailmart.sources.warehouse import Warehouse

COLUMNS = [("id", "bigint"), ("uniq_id", "string"), ("date_time", "timestamp_ntz"), ("item_name", "string"),
           ("payment_amount", "decimal(14,2)"), ("status", "string")]


def test_an_incomplete_day_is_refused_and_caught_up_later(spark, tmp_path):
    """Two days from CSV; the first lacks a file, stages nothing, and takes its place once the file is there."""
    first, second = dt.date(2026, 12, 18), dt.date(2026, 12, 19)
    landing = tmp_path / "landing"
    headers = {name: ",".join(c for c, _ in columns) for name, columns in SOURCE_COLUMNS.items()}

    def land(path, name, *rows):
        (landing / path).mkdir(parents=True, exist_ok=True)
        (landing / path / f"{name}.csv").write_text("\n".join([headers[name.removesuffix("_inc")], *rows]) + "\n")

    def order(n, key, day):
        return f'{n},{key},{day} 10:00:00,1,"Made-up\nTown",5,A,B,7,"x ""y"" \\",1,2.50,shipped'

    for name in SOURCE_COLUMNS:
        land("full", name, *([order(1, "old", first)] if name == "user_order_log" else []))
    for day, key in ((first, "a"), (second, "b")):
        land(f"batch_date={day}", "user_order_log_inc", order(1, key, day), order(2, "late", first))
        land(f"batch_date={day}", "user_activity_log_inc")
    land(f"batch_date={second}", "customer_research_inc")
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def staged():
        return sorted((r.uniq_id, r.batch_date) for r in read_staged(wh, "user_order_log").collect())

    assert catch_up_from_csv(spark, str(landing), wh, first, second) == [first]
    assert [r.batch_date for r in wh.read("control/refused_days").collect()] == [first]
    assert staged() == [("b", second), ("late", second), ("old", None)]
    assert {r.city_name for r in read_staged(wh, "user_order_log").collect()} == {"Made-up\nTown"}
    land(f"batch_date={first}", "customer_research_inc")
    assert catch_up_from_csv(spark, str(landing), wh, first, second) == []
    assert staged() == [("a", first), ("b", second), ("late", first)]


def test_profile_groups_one_column_at_a_time(spark):
    df = spark.createDataFrame([(1, "b", None), (1, None, None), (2, "B", None)], "n long, t string, e date")
    profile = column_profile(df)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in profile.collect()] == [
        ("n", "bigint", 3, 0, 2, "1", "2"), ("t", "string", 3, 1, 2, "B", "b"), ("e", "date", 3, 3, 0, None, None)]
    assert tuple(column_profile(df.limit(0)).first()) == ("n", "bigint", 0, 0, 0, None, None)
