"""Declared table layouts and the write-time conformance check.

Staged tables keep the source columns without the surrogate ``id`` plus
``batch_date`` (the increment a row came in, NULL for the full extract); the
two logs add ``event_date``, the date of ``date_time``, which is how they are
partitioned on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLUMNS = [
    ("uniq_id", "string"),
    ("date_time", "timestamp_ntz"),
    ("city_id", "int"),
    ("city_name", "string"),
    ("customer_id", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("item_id", "int"),
    ("item_name", "string"),
    ("quantity", "bigint"),
    ("payment_amount", "decimal(14,2)"),
    ("status", "string"),
]
ACTIVITY_COLUMNS = [
    ("uniq_id", "string"),
    ("date_time", "timestamp_ntz"),
    ("customer_id", "bigint"),
    ("action", "string"),
]
RESEARCH_COLUMNS = [
    ("research_date", "date"),
    ("city_id", "int"),
    ("sales_qty", "bigint"),
    ("sales_amt", "decimal(14,2)"),
]
PRICE_COLUMNS = [
    ("item_name", "string"),
    ("price", "decimal(14,2)"),
]
D_CITY_COLUMNS = [("city_id", "int"), ("city_name", "string")]
D_ITEM_COLUMNS = [("item_id", "int"), ("item_name", "string")]
D_CUSTOMER_COLUMNS = [
    ("customer_id", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("city_id", "int"),
]
D_CALENDAR_COLUMNS = [("date_id", "int"), ("date_actual", "date")]
F_SALES_COLUMNS = [
    ("date_id", "int"),
    ("item_id", "int"),
    ("customer_id", "bigint"),
    ("city_id", "int"),
    ("quantity", "bigint"),
    ("payment_amount", "decimal(14,2)"),
    ("status", "string"),
]
# The retention mart as declared: period_name is varchar(10), money numeric(14,2).
F_CUSTOMER_RETENTION_COLUMNS = [
    ("new_customers_count", "bigint"),
    ("returning_customers_count", "bigint"),
    ("refunded_customer_count", "bigint"),
    ("period_name", "varchar(10)"),
    ("period_id", "int"),
    ("item_id", "int"),
    ("new_customers_revenue", "decimal(14,2)"),
    ("returning_customers_revenue", "decimal(14,2)"),
    ("customers_refunded", "decimal(14,2)"),
]
# The check log as declared: names varchar(255), result numeric(8,2) in [0, 1].
DQ_CHECKS_RESULTS_COLUMNS = [
    ("table_name", "varchar(255)"),
    ("dq_check_name", "varchar(255)"),
    ("datetime", "timestamp_ntz"),
    ("dq_check_result", "decimal(8,2)"),
]

SOURCE_COLUMNS = {
    "user_order_log": [("id", "bigint")] + ORDER_COLUMNS,
    "user_activity_log": [("id", "bigint")] + ACTIVITY_COLUMNS,
    "customer_research": RESEARCH_COLUMNS,
    "price_log": PRICE_COLUMNS,
}


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(type_name: str) -> T.DataType:
    """Spark type for a declared type; ``varchar(n)`` is stored as string."""
    if type_name.startswith("varchar"):
        return T.StringType()
    if type_name.startswith("decimal(") and type_name.endswith(")"):
        precision, scale = (int(x) for x in type_name[len("decimal("):-1].split(","))
        return T.DecimalType(precision, scale)
    return _SIMPLE_TYPES[type_name]


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, spark_type(t), True) for name, t in columns])


def ddl_of(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {spark_type(t).simpleString()}" for name, t in columns)


def _varchar_length(type_name: str) -> int | None:
    if type_name.startswith("varchar(") and type_name.endswith(")"):
        return int(type_name[len("varchar("):-1])
    return None


def _decimal_bound(type_name: str) -> tuple[int, int] | None:
    t = spark_type(type_name)
    if isinstance(t, T.DecimalType):
        return t.precision, t.scale
    return None


def _checked(column: Column, name: str, type_name: str) -> Column:
    """Cast to the declared type, raising instead of truncating or nulling."""
    length = _varchar_length(type_name)
    if length is not None:
        value = column.cast("string")
        return F.when(
            F.length(value) > length,
            F.raise_error(F.concat(F.lit(f"value too long for {name} {type_name}: "), value)),
        ).otherwise(value)
    bound = _decimal_bound(type_name)
    if bound is not None:
        precision, scale = bound
        limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision - scale + 1},0)")
        rounded = F.round(column, scale)
        return F.when(
            F.abs(rounded) >= limit,
            F.raise_error(F.concat(F.lit(f"numeric overflow for {name} {type_name}: "), column.cast("string"))),
        ).otherwise(rounded.cast(type_name))
    return column.cast(spark_type(type_name))


def conform_schema(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Order and cast columns to a declared layout.

    Over-long text and numbers that do not fit the declared precision raise an
    error when the plan runs, whatever the session's ANSI setting, so a bad
    value can never be written silently.
    """
    return df.select(*[_checked(F.col(name), name, t).alias(name) for name, t in columns])
