"""Cleaning steps applied to extracts before they are staged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.expressions import SHIPPED, day_bounds, in_day


def drop_surrogate_id(df: DataFrame, column: str = "id") -> DataFrame:
    """Drop the source's row id; a no-op when the extract has none."""
    return df.drop(column)


def dedup_keep_first(df: DataFrame, key: str = "uniq_id", order_by: str | list[str] = "id",
                     within: list[str] | None = None) -> DataFrame:
    """Keep the first row per ``key`` (NULL keys forming one group) within each ``within`` group.

    "First" is the smallest ``order_by``.  Written as ``row_number() == 1`` so
    that Spark plans a partial per-group limit before the shuffle: a hot key
    sends at most one row per map task across the network.  Without the key
    column the extract is returned unchanged.
    """
    if key not in df.columns:
        return df
    orders = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*(within or []), key).orderBy(*[F.col(c).asc_nulls_last() for c in orders])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


# Most repeated keys that are sent to every task; as hashes they take about 200 MB there.
REPEATED_KEYS_BROADCAST = 5_000_000


def dedup_rare_repeats(df: DataFrame, key: str = "uniq_id", order_by: str | list[str] = "id") -> DataFrame:
    """As :func:`dedup_keep_first` for a stored extract in which few keys repeat: only their rows are shuffled.

    Hashes of the keys are counted first, so ``df`` is read three times.  Two keys of one hash are merely compared
    needlessly.  If many keys repeat, all rows are shuffled.
    """
    if key not in df.columns:
        return df
    hashed = F.xxhash64(key)
    repeated = (df.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select("_hash").checkpoint(eager=True))
    if repeated.count() > REPEATED_KEYS_BROADCAST:
        return dedup_keep_first(df, key, order_by)
    found = F.broadcast(repeated)
    once = df.join(found, hashed == found["_hash"], "left_anti")
    return once.unionByName(dedup_keep_first(df.join(found, hashed == found["_hash"], "left_semi"), key, order_by))


def default_status(df: DataFrame, value: str = SHIPPED) -> DataFrame:
    """Add ``status`` when the column is missing; NULL values in an existing column stay NULL."""
    if "status" in df.columns:
        return df
    return df.withColumn("status", F.lit(value))


def filter_business_date(df: DataFrame, ds: dt.date, ts_col: str = "date_time") -> DataFrame:
    """Rows whose event falls on ``ds``."""
    return df.where(in_day(ts_col, ds))


def outside_days(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """True for rows not dated in ``[start, end]``, undated rows included."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = day_bounds(start, end)
    return c.isNull() | (c < lo) | (c >= hi)


def delete_date_range(df: DataFrame, start: dt.date, end: dt.date, ts_col: str = "date_time") -> DataFrame:
    """Remove rows whose event date lies in ``[start, end]``; rows without a date stay.

    Whole days are removed, not only rows at midnight.
    """
    return df.where(outside_days(ts_col, start, end))
