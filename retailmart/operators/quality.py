"""Data-quality checks and the check log.

A check yields rows ``(table_name, dq_check_name, observed, dq_check_result)``
where the result is 0.00 for pass and 1.00 for fail, the log's numeric(8,2).
Each check is one global aggregate, so it is a single pass over its table
with map-side partial aggregation; checks on the same table share the pass.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.functions.expressions import timestamp_at
from retailmart.schemas import DQ_CHECKS_RESULTS_COLUMNS, conform_schema

PASS = Decimal("0.00")
FAIL = Decimal("1.00")
CHECK_COLUMNS = ["table_name", "dq_check_name", "observed", "dq_check_result"]


def outcome(passed: Column) -> Column:
    """0.00 when ``passed`` holds, else 1.00, as numeric(8,2)."""
    return F.when(passed, F.lit(PASS)).otherwise(F.lit(FAIL)).cast("decimal(8,2)")


def null_check_name(table: str) -> str:
    return f"{table}_isNull"


def distinct_count_check_name(table: str) -> str:
    return f"check_row_count_{table}"


def tolerance_bounds(expected: float, tolerance: float) -> tuple[Decimal, Decimal]:
    e, t = Decimal(str(expected)), Decimal(str(tolerance))
    return e * (1 - t), e * (1 + t)


def _check_rows(aggregate: DataFrame, checks: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """Turn one aggregated row into one row per check without re-reading the input."""
    structs = [
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("dq_check_name"),
                 observed.cast("bigint").alias("observed"), outcome(passed).alias("dq_check_result"))
        for table, name, observed, passed in checks
    ]
    return aggregate.select(F.inline(F.array(*structs)))


def null_check(df: DataFrame, table: str, column: str = "customer_id") -> DataFrame:
    """Rows with a NULL ``column``; passes at zero, so an empty table passes."""
    agg = df.agg(F.count_if(F.col(column).isNull()).alias("nulls"))
    return _check_rows(agg, [(table, null_check_name(table), F.col("nulls"), F.col("nulls") == 0)])


def distinct_count_check(df: DataFrame, table: str, column: str = "customer_id", expected: float = 3,
                         tolerance: float = 0.1) -> DataFrame:
    """Exact distinct non-NULL ``column`` count within ``expected`` ± ``tolerance`` (relative, inclusive)."""
    lo, hi = tolerance_bounds(expected, tolerance)
    agg = df.agg(F.count_distinct(column).alias("distinct"))
    return _check_rows(agg, [(table, distinct_count_check_name(table), F.col("distinct"),
                              F.col("distinct").between(F.lit(lo), F.lit(hi)))])


def customer_checks(df: DataFrame, table: str, column: str = "customer_id", expected: float = 3,
                    tolerance: float = 0.1) -> DataFrame:
    """The null check and the distinct-count check of one log in a single pass."""
    lo, hi = tolerance_bounds(expected, tolerance)
    agg = df.agg(F.count_if(F.col(column).isNull()).alias("nulls"), F.count_distinct(column).alias("distinct"))
    return _check_rows(agg, [
        (table, null_check_name(table), F.col("nulls"), F.col("nulls") == 0),
        (table, distinct_count_check_name(table), F.col("distinct"), F.col("distinct").between(F.lit(lo), F.lit(hi))),
    ])


def approx_distinct_count(df: DataFrame, table: str, column: str = "customer_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``column`` values; fixed memory per table."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("approx_customers")).select(
        F.lit(table).alias("table_name"), "approx_customers")


def range_check(df: DataFrame, table: str, column: str, check_name: str, lo: float = 0, hi: float = 1) -> DataFrame:
    """Values outside ``[lo, hi]``; NULL counts as inside."""
    outside = F.count_if(~F.col(column).between(F.lit(lo), F.lit(hi)))
    agg = df.agg(outside.alias("outside"))
    return _check_rows(agg, [(table, check_name, F.col("outside"), F.col("outside") == 0)])


def log_rows(checks: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Check outcomes as check-log rows stamped with midnight of the run date (today by default)."""
    stamp = timestamp_at(run_date) if run_date is not None else F.current_date().cast("timestamp_ntz")
    rows = checks.select("table_name", "dq_check_name", stamp.alias("datetime"), "dq_check_result")
    return conform_schema(rows, DQ_CHECKS_RESULTS_COLUMNS)


def failed_checks(log: DataFrame) -> DataFrame:
    """Logged outcomes that failed (result exactly 1)."""
    return log.where(F.col("dq_check_result") == F.lit(FAIL))


def check_summary(log: DataFrame) -> DataFrame:
    """Per logged check: runs, run days, failures, out-of-range and missing results, latest failure."""
    result = F.col("dq_check_result")
    failed = result == F.lit(FAIL)
    return log.groupBy("table_name", "dq_check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct(F.col("datetime").cast("date")).alias("run_days"),
        F.count_if(failed).alias("failures"),
        F.count_if(~result.between(F.lit(0), F.lit(1))).alias("out_of_range"),
        F.count_if(result.isNull()).alias("missing"),
        F.max(F.when(failed, F.col("datetime"))).alias("last_failure"),
    )


def expected_files(spark: SparkSession, tables: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """One row per (increment day, table) with the file name that day should bring."""
    days = (end - start).days + 1
    grid = spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("batch_date"))
    parts = [grid.select("batch_date", F.lit(t).alias("table_name"), F.lit(f"{t}_inc.csv").alias("file_name"))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_arrival_check(listing: DataFrame, expected: DataFrame) -> DataFrame:
    """Per expected file: pass when the listing shows it with a non-zero length.

    Missing and empty files fail; a rewritten file passes when any of its
    listing rows is non-empty; unexpected names are ignored.
    """
    arrived = listing.groupBy("batch_date", "file_name").agg(F.max(F.col("length") > 0).alias("arrived"))
    joined = expected.join(arrived, ["batch_date", "file_name"], "left")
    return joined.select("batch_date", "table_name", F.lit("file_sensor").alias("dq_check_name"),
                         outcome(F.coalesce(F.col("arrived"), F.lit(False))).alias("dq_check_result"))


def full_extract_arrival_check(listing: DataFrame, spark: SparkSession, tables: list[str]) -> DataFrame:
    """Per full extract: pass when ``<table>.csv`` is listed without a batch date and is non-empty."""
    names = spark.createDataFrame([(t, f"{t}.csv") for t in tables], "table_name string, file_name string")
    arrived = (listing.where(F.col("batch_date").isNull())
               .groupBy("file_name").agg(F.max(F.col("length") > 0).alias("arrived")))
    joined = names.join(arrived, "file_name", "left")
    return joined.select("table_name", F.lit("file_sensor").alias("dq_check_name"),
                         F.lit(None).cast("bigint").alias("observed"),
                         outcome(F.coalesce(F.col("arrived"), F.lit(False))).alias("dq_check_result"))


def _spelled(value: Column, kind: T.DataType) -> Column:
    """A value as text; a time shows six digits of its fraction, or none if that is zero."""
    if isinstance(kind, T.TimestampNTZType):
        whole = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        return F.when(F.date_trunc("second", value) == value, whole).otherwise(
            F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: its type, rows, NULLs, different values, and the smallest and largest value as text.

    Values compare by the column's type, text by code point.  Types are named ``bigint``, ``decimal``, ``date``,
    ``timestamp`` or ``string``.  Every column is read on its own, so ``df`` should be a stored table.
    """
    profiles = []
    for field in df.schema:
        # A column on its own is grouped as narrow rows; counting all columns' values at once copies each row per column.
        values = df.groupBy(df[f"`{field.name}`"].alias("value")).agg(F.count(F.lit(1)).alias("n"))
        profiles.append(values.agg(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.typeName().removesuffix("_ntz").replace("long", "bigint")).alias("column_type"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            _spelled(F.min("value"), field.dataType).alias("smallest"),
            _spelled(F.max("value"), field.dataType).alias("largest")))
    return reduce(DataFrame.unionAll, profiles)
