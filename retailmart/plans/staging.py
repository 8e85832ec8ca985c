"""Staging of full extracts and daily increments.

Staged logs are Parquet tables partitioned by ``event_date`` (the day of ``date_time``) and ``batch_date`` (the
increment a row came in; NULL for the full extract).  By the rules, loading a day first removes what is staged for it
from earlier loads.  Nothing is deleted for that: a row dated after its own batch is hidden as soon as its day has been
loaded, which the two partition columns tell.  What was staged at any earlier time can thus still be read, and so
a day can be staged again at any time.

Whether an event is staged depends on its own deliveries alone: a delivery counts unless an earlier one still holds
the ``uniq_id``.  So any range of days is staged in one pass, by a fold over each event's few deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.expressions import event_date
from retailmart.operators.cleaning import dedup_keep_first, dedup_rare_repeats, default_status, drop_surrogate_id
from retailmart.operators.keys import keys_among
from retailmart.schemas import (
    ACTIVITY_COLUMNS,
    ORDER_COLUMNS,
    PRICE_COLUMNS,
    RESEARCH_COLUMNS,
    struct_of,
)
from retailmart.sources.tables import full_extract, read_table
from retailmart.sources.warehouse import Warehouse

LOG_PARTITIONS = ["event_date", "batch_date"]

# Staged layout of each source: its columns (without the source id) and whether
# it is a log keyed by uniq_id and stored by event date.
STAGED = {
    "user_order_log": (ORDER_COLUMNS, True),
    "user_activity_log": (ACTIVITY_COLUMNS, True),
    "customer_research": (RESEARCH_COLUMNS, False),
    "price_log": (PRICE_COLUMNS, False),
}


def staged_table(source: str) -> str:
    return f"staging/{source}"


def staged_schema(source: str):
    columns, is_log = STAGED[source]
    extra = [("batch_date", "date")] + ([("event_date", "date")] if is_log else [])
    if source == "price_log":
        extra = []
    return struct_of(columns + extra)


def staged_columns(source: str) -> list[str]:
    return [name for name, _ in STAGED[source][0]]


def loaded_days(wh: Warehouse, source: str) -> set[dt.date]:
    """The days whose increments of a log have been staged, empty ones included."""
    return {dt.date.fromisoformat(name) for name in wh.marks(staged_table(source))}


def superseded(days: set[dt.date], event: str = "event_date", batch: str = "batch_date") -> Column:
    """True for rows that the loading of ``days`` removed: dated on one of them, and staged before it."""
    hidden = F.lit(False)
    ordered = sorted(days)
    for _, run in groupby(enumerate(ordered), key=lambda x: x[1].toordinal() - x[0]):
        stretch = [day for _, day in run]
        hidden = hidden | F.col(event).between(F.lit(stretch[0]), F.lit(stretch[-1]))
    return F.coalesce(hidden, F.lit(False)) & (F.col(batch).isNull() | (F.col(batch) < F.col(event)))


def read_all_staged(wh: Warehouse, source: str) -> DataFrame:
    """Every row ever staged, also those that the loading of their day has removed since."""
    schema = staged_schema(source)
    return wh.read(staged_table(source), schema).select(*schema.fieldNames())


def read_staged(wh: Warehouse, source: str, as_of: dt.date | None = None) -> DataFrame:
    """The staged rows with their ``batch_date`` (and ``event_date`` for logs), now or after the load of ``as_of``."""
    rows = read_all_staged(wh, source)
    if as_of is not None:
        rows = rows.where(F.col("batch_date").isNull() | (F.col("batch_date") <= F.lit(as_of)))
    if not STAGED[source][1]:
        return rows
    days = {day for day in loaded_days(wh, source) if as_of is None or day <= as_of}
    return rows.where(~superseded(days)) if days else rows


def clean_extract(rows: DataFrame, source: str) -> DataFrame:
    """Per-batch cleaning: keep the first row per ``uniq_id`` by source id, drop the id, default status."""
    cleaned = rows
    if "uniq_id" in rows.columns:
        if "batch_date" in rows.columns:
            cleaned = dedup_keep_first(cleaned, "uniq_id", "id", within=["batch_date"])
        else:
            cleaned = dedup_rare_repeats(cleaned, "uniq_id", "id")
    cleaned = drop_surrogate_id(cleaned)
    if source == "user_order_log":
        cleaned = default_status(cleaned)
    return cleaned


def _staged_shape(rows: DataFrame, source: str) -> DataFrame:
    columns, is_log = STAGED[source]
    cols = [F.col(name).cast(t if not t.startswith("varchar") else "string").alias(name) for name, t in columns]
    if source == "price_log":
        return rows.select(*cols)
    batch = F.col("batch_date") if "batch_date" in rows.columns else F.lit(None)
    out = rows.select(*cols, batch.cast("date").alias("batch_date"))
    if is_log:
        out = out.withColumn("event_date", event_date("date_time"))
    return out


def stage_full_extract(wh: Warehouse, source: str, extract: DataFrame, replace: bool = False) -> int:
    """Clean a full extract and append it to staging; returns rows written.

    Loading the same extract again appends it again, as a plain load would.
    With ``replace`` it becomes the whole staged table, which is safe to repeat.
    """
    rows = _staged_shape(clean_extract(extract.drop("batch_date"), source), source)
    _, is_log = STAGED[source]
    partition_by = LOG_PARTITIONS if is_log else (["batch_date"] if source != "price_log" else None)
    write = wh.overwrite if replace else wh.append
    return write(staged_table(source), rows, partition_by=partition_by)


LONG_AGO, FOREVER = dt.date(1000, 1, 1), dt.date(9999, 12, 31)


def first_deliveries(batches: DataFrame, known: DataFrame, days: set[dt.date]) -> DataFrame:
    """The rows of ``batches`` that staging takes: those whose ``uniq_id`` no earlier delivery holds at that time.

    ``batches`` has one row per ``uniq_id`` and ``batch_date``; ``known`` has what was staged before (``uniq_id``,
    ``event_date``, ``batch_date``), ``days`` are all days loaded by then.  An event dated after its batch holds its
    ``uniq_id`` until the load of its day, others hold it for good.  NULL ids hold nothing and are always taken.
    """
    def held_until(event: str, batch: str) -> Column:
        return F.when(superseded(days, event, batch), F.col(event)).otherwise(F.lit(FOREVER))

    rows = batches.where(F.col("uniq_id").isNotNull())
    delivery = F.struct("batch_date", held_until("event_date", "batch_date").alias("_until"), *(
        c for c in batches.columns if c not in ("batch_date", "uniq_id")))
    # One event comes in a few batches at most, so its deliveries fit in an array.
    events = rows.groupBy("uniq_id").agg(F.collect_list(delivery).alias("_deliveries"))
    last = F.max(F.struct("batch_date", held_until("event_date", "batch_date").alias("until")))
    before = known.groupBy(F.col("uniq_id").alias("_known")).agg(last["until"].alias("_until"))
    events = events.join(before, F.col("uniq_id") == F.col("_known"), "left")
    in_order = F.array_sort("_deliveries")  # by batch, the first field
    nothing = F.filter("_deliveries", lambda _: F.lit(False))
    start = F.struct(F.coalesce("_until", F.lit(LONG_AGO)).alias("until"), nothing.alias("taken"))
    folded = F.aggregate(in_order, start, lambda held, new: F.when(new["batch_date"] < held["until"], held).otherwise(
        F.struct(new["_until"].alias("until"), F.concat(held["taken"], F.array(new)).alias("taken"))))
    taken = events.select("uniq_id", F.explode(folded["taken"]).alias("_row")).select("uniq_id", "_row.*")
    return taken.select(*batches.columns).unionByName(batches.where(F.col("uniq_id").isNull()))


def stage_log_batches(wh: Warehouse, source: str, batches: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
    """Stage the increments of all ``days`` of a log at once; returns rows staged per day.

    The result is that of staging one day after another: removing what is staged for the day, keeping the first row
    per ``uniq_id`` within the increment, dropping rows whose ``uniq_id`` is still staged and appending the rest.
    ``batches`` has the increments' rows with their ``batch_date``; a day without rows still clears what is staged for
    it.  ``days`` must leave out no staged day between them.  Staging days again replaces all that their increments staged before.  Later increments are not looked at: if
    a corrected file changes which events a day holds, stage them again too (see :func:`reload_log_days`).
    """
    chosen = batches.where(F.col("batch_date").isin(days))
    cleaned = _staged_shape(clean_extract(chosen, source), source)
    stored = read_all_staged(wh, source)
    earlier = stored.where(F.col("batch_date").isNull() | (F.col("batch_date") < F.lit(min(days))))
    known = keys_among(earlier.select("uniq_id", "event_date", "batch_date"), chosen, "uniq_id", chosen.count())
    kept = first_deliveries(cleaned, known, loaded_days(wh, source) | set(days)).checkpoint(eager=True)
    counts = replace_batches(wh, staged_table(source), stored, kept, LOG_PARTITIONS, days)
    wh.mark(staged_table(source), [day.isoformat() for day in days])
    return counts


def replace_batches(wh: Warehouse, table: str, stored: DataFrame, rows: DataFrame, partition_by: list[str],
                    days: list[dt.date]) -> dict[dt.date, int]:
    """Let ``rows`` be all that a table holds of the increments of ``days``; returns rows per day."""
    def partitions(df: DataFrame) -> dict[tuple, int]:
        return {tuple(r)[:-1]: r["count"] for r in df.groupBy(*partition_by).count().collect()}

    new = partitions(rows)
    stale = set(partitions(stored.where(F.col("batch_date").isin(days)))) - set(new)
    wh.overwrite_partitions(table, rows, partition_by)
    for values in stale:
        empty = wh.spark.createDataFrame([], stored.drop(*partition_by).schema)
        folder = "/".join(partition_folder(c, day) for c, day in zip(partition_by, values))
        empty.write.mode("overwrite").parquet(f"{wh.path(table)}/{folder}")
    at = partition_by.index("batch_date")
    return {day: sum(n for values, n in new.items() if values[at] == day) for day in days}


def partition_folder(column: str, day: dt.date | None) -> str:
    return f"{column}={day.isoformat() if day else '__HIVE_DEFAULT_PARTITION__'}"


def stage_log_batch(wh: Warehouse, source: str, batch_rows: DataFrame, ds: dt.date) -> int:
    """Stage one daily increment of a log; returns rows staged."""
    return stage_log_batches(wh, source, batch_rows.withColumn("batch_date", F.lit(ds)), [ds])[ds]


def days_of_batches(staged: DataFrame, days: list[dt.date]) -> set[dt.date | None]:
    """Event days on which the increments of ``days`` have staged rows: their own and a few around them."""
    rows = staged.where(F.col("batch_date").isin(days)).select("event_date").distinct().collect()
    return {r["event_date"] for r in rows}


def reload_log_days(wh: Warehouse, source: str, batch_of: Callable[[dt.date], DataFrame] | DataFrame, first: dt.date,
                    last: dt.date) -> None:
    """Stage the batches from ``first`` to ``last``, the latest staged, again in one pass.

    Staging then equals a first run in which the batches were what ``batch_of`` gives now, so a corrected day
    takes effect and late rows of later batches stay.  Every batch is looked up before anything is changed.
    Batches that lie in one table are better given as that table, with their ``batch_date``: it is then read once for
    all days.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    if isinstance(batch_of, DataFrame):
        batches = batch_of
    else:
        batches = reduce(DataFrame.unionByName, [batch_of(day).withColumn("batch_date", F.lit(day)) for day in days])
    stage_log_batches(wh, source, batches, days)


def stage_research_batches(wh: Warehouse, batches: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
    """Replace the rows that the increments of ``days`` added to staged research; nothing is deduplicated."""
    rows = _staged_shape(batches.where(F.col("batch_date").isin(days)), "customer_research")
    stored = read_all_staged(wh, "customer_research")
    return replace_batches(wh, staged_table("customer_research"), stored, rows, ["batch_date"], days)


def source_batch(source: DataFrame, ds: dt.date) -> DataFrame:
    """One daily increment of a source table: its rows with ``batch_date = ds``."""
    return source.where(F.col("batch_date") == F.lit(ds))


def stage_increment(wh: Warehouse, spark: SparkSession, tables_dir: str, source: str, ds: dt.date) -> int:
    return stage_batches(wh, source, read_table(spark, tables_dir, source), [ds])[ds]


def stage_batches(wh: Warehouse, source: str, batches: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
    """Stage the increments of ``days`` by the rules of their source; returns rows staged per day."""
    if source == "customer_research":
        return stage_research_batches(wh, batches, days)
    return stage_log_batches(wh, source, batches, days)


def initial_load(spark: SparkSession, tables_dir: str, wh: Warehouse,
                 sources: tuple[str, ...] = ("user_order_log", "user_activity_log", "customer_research",
                                             "price_log"), replace: bool = False) -> dict[str, int]:
    """Clean and stage the full extracts; returns rows written per table."""
    counts = {}
    for source in sources:
        counts[source] = stage_full_extract(wh, source, full_extract(read_table(spark, tables_dir, source)), replace)
    return counts
