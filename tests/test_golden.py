"""Hand-derived results on a nine-row order log, and edge cases of single operators."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailmart.functions import expressions as X
from retailmart.operators import cleaning, keys, quality
from retailmart.schemas import F_CUSTOMER_RETENTION_COLUMNS, conform_schema

DS = dt.date(2024, 1, 2)
ORDER_DDL = ("uniq_id string, date_time timestamp_ntz, city_id int, city_name string, customer_id bigint, "
             "first_name string, last_name string, item_id int, item_name string, quantity bigint, "
             "payment_amount decimal(14,2), status string")


def ts(text):
    return dt.datetime.fromisoformat(text)


# Made-up order rows for the test: two cities, three items, four customers.
GOLDEN = [
    ("u01", ts("2024-01-01 09:00:00"), 1, "Alder", 1, "Ann", "Ash", 10, "tea", 1, D("40.00"), "shipped"),
    ("u02", ts("2024-01-02 00:00:00"), 2, "Birch", 1, "Ann", "Ash", 10, "tea", 1, D("100.00"), "shipped"),
    ("u03", ts("2024-01-02 10:00:00"), 1, "Alder", 2, "Bo", "Bay", 10, "tea", 1, D("50.00"), "shipped"),
    ("u04", ts("2024-01-02 11:00:00"), 1, "Alder", 3, "Cy", "Cole", 10, "tea", 1, D("50.00"), "shipped"),
    ("u05", ts("2024-01-02 12:00:00"), 2, "Birch", 4, "Di", "Dunn", 20, "mug", 2, D("80.00"), "shipped"),
    ("u06", ts("2024-01-02 13:00:00"), 2, "Birch", 4, "Di", "Dunn", 20, "mug", 1, D("30.00"), "refunded"),
    ("u07", ts("2024-01-02 14:00:00"), 1, "Alder", 2, "Bo", "Bay", 20, "mug", 1, D("25.00"), "refunded"),
    ("u08", ts("2024-01-02 15:00:00"), 1, "Alder", 3, "Cy", "Cole", 30, "pot", 1, D("70.00"), "shipped"),
    ("u09", ts("2024-01-03 08:00:00"), 1, "Alder", 3, "Cy", "Cole", 30, "pot", 1, D("70.00"), "shipped"),
]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(GOLDEN, ORDER_DDL)


def test_checks_on_golden(orders):
    rows = {r.dq_check_name: r for r in quality.customer_checks(orders, "user_order_log").collect()}
    assert rows["user_order_log_isNull"].dq_check_result == D("0.00")
    assert rows["check_row_count_user_order_log"].observed == 4
    assert rows["check_row_count_user_order_log"].dq_check_result == D("1.00")


def test_keep_first_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "id bigint, uniq_id string")
    assert sorted(r.id for r in cleaning.dedup_keep_first(df).collect()) == [1, 3]


def test_default_status_keeps_nulls(spark):
    with_status = spark.createDataFrame([(1, None)], "id bigint, status string")
    assert cleaning.default_status(with_status).collect()[0].status is None
    without = spark.createDataFrame([(1,)], "id bigint")
    assert cleaning.default_status(without).collect()[0].status == "shipped"


@pytest.mark.parametrize("dim_keys,expected", [([], {1, 2, None}), ([1], {2}), ([1, None], set())])
def test_not_in_truth_table(spark, dim_keys, expected):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(k,) for k in dim_keys], "k int")
    assert {r.k for r in keys.unseen_keys(rows, dim, "k").collect()} == expected


def test_foreign_key_check(spark):
    child = spark.createDataFrame([(10,), (99,), (None,)], "item_id int")
    parent = spark.createDataFrame([(10,)], "item_id int")
    assert [r.item_id for r in keys.foreign_key_check(child, parent, "item_id").collect()] == [99]


def test_batch_gate_modes(spark):
    batch = spark.createDataFrame([("a",), ("b",), ("c",)], "uniq_id string")
    staged = spark.createDataFrame([("b",)], "uniq_id string")
    assert keys.append_unless_conflict(batch, staged).count() == 0
    assert keys.append_unless_conflict(batch, staged, mode="rows").count() == 2


def test_iso_weeks(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2023, 12, 31),), (dt.date(2024, 12, 30),)], "d date")
    got = [(r.w, r.y) for r in df.select(X.iso_week("d").alias("w"), X.iso_week_year("d").alias("y")).collect()]
    assert got == [(53, 2020), (52, 2023), (1, 2025)]


def test_range_check_counts_only_outside_values(spark):
    df = spark.createDataFrame([(D("0"),), (D("1"),), (None,), (D("1.01"),)], "v decimal(8,2)")
    row = quality.range_check(df, "t", "v", "range").collect()[0]
    assert (row.observed, row.dq_check_result) == (1, D("1.00"))


def test_null_and_distinct_checks_on_empty_table(spark):
    empty = spark.createDataFrame([], "customer_id bigint")
    assert quality.null_check(empty, "t").collect()[0].dq_check_result == D("0.00")
    assert quality.distinct_count_check(empty, "t").collect()[0].dq_check_result == D("1.00")


def test_conform_rejects_long_label_and_overflow(spark):
    ddl = ("new_customers_count bigint, returning_customers_count bigint, refunded_customer_count bigint, "
           "period_name string, period_id int, item_id int, new_customers_revenue decimal(38,2), "
           "returning_customers_revenue decimal(38,2), customers_refunded decimal(38,2)")
    ok = spark.createDataFrame([(1, 0, 0, "weekly", 1, 1, D("1.00"), None, None)], ddl)
    assert conform_schema(ok, F_CUSTOMER_RETENTION_COLUMNS).count() == 1
    long_label = spark.createDataFrame([(1, 0, 0, "x" * 11, 1, 1, D("1.00"), None, None)], ddl)
    with pytest.raises(Exception):
        conform_schema(long_label, F_CUSTOMER_RETENTION_COLUMNS).collect()
    huge = spark.createDataFrame([(1, 0, 0, "weekly", 1, 1, D("1000000000000.00"), None, None)], ddl)
    with pytest.raises(Exception):
        conform_schema(huge, F_CUSTOMER_RETENTION_COLUMNS).collect()


def test_delete_range_keeps_undated_and_outside_rows(spark, orders):
    left = cleaning.delete_date_range(orders, DS, DS)
    assert sorted(r.uniq_id for r in left.collect()) == ["u01", "u09"]


def test_shuffle_sizing_follows_input_size():
    from retailmart.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 << 30) == 40
    assert shuffle_partitions_for(100 << 40) == 100_000
