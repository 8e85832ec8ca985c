"""End-to-end jobs: daily increment, catch-up backfill with restart, and their reports.

A run over a range of business dates stages the increments of all of them, adds unseen members (non-NULL keys) to the
dimensions as daily refreshes would, and overwrites the sales fact with the signed sales of the last date and the
retention mart, which is refused when an item has no parent in the item dimension.  A daily run is a range of one
date; a longer range takes the same few Spark jobs and ends alike.

Each finished step of each date is recorded in a journal, so a run started again after a stop skips what is done; a
step interrupted half-way is itself repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.operators import retention as R
from retailmart.operators import sales as S
from retailmart.operators.keys import foreign_key_check
from retailmart.plans import dimensions as PD
from retailmart.plans import staging as ST
from retailmart.plans.marts import BUSINESS_DATE, CALENDAR_END, CALENDAR_START, CATCH_UP_START
from retailmart.schemas import SOURCE_COLUMNS
from retailmart.session import new_work_dir
from retailmart.sources.csv import csv_scan, increment_scan
from retailmart.sources.tables import read_table
from retailmart.sources.warehouse import Warehouse

JOURNAL = "control/journal"
JOURNAL_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("rows", T.LongType()),
])
INITIAL_KEY = "initial"
DAILY_SOURCES = ("user_order_log", "user_activity_log", "customer_research")
REFUSED_DAYS = "control/refused_days"


class StopRequested(Exception):
    """Raised when a run reaches the step it was asked to stop after."""


class ForeignKeyViolation(Exception):
    """The retention rows reference items missing from the item dimension."""


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


class Journal:
    """Finished steps of a job, kept as empty marker files named ``<run>__<step>__<rows>``.

    Markers are created through the Hadoop file system of the warehouse root, so
    recording a step costs no Spark job and works on any shared storage.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        jvm = wh.spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._dir = self._path(wh.path(JOURNAL))
        self._fs = self._dir.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration())
        self.done: dict[tuple[str, str], int] = {}
        if self._fs.exists(self._dir):
            for status in self._fs.listStatus(self._dir):
                parts = status.getPath().getName().split("__")
                if len(parts) == 3:
                    self.done[(parts[0], parts[1])] = int(parts[2])

    def record(self, run_key: str, step: str, rows: int) -> None:
        marker = self._path(self._dir, f"{run_key}__{step}__{int(rows)}")
        self._fs.create(marker, True).close()
        self.done[(run_key, step)] = int(rows)

    def table(self) -> DataFrame:
        rows = [(k, s, r) for (k, s), r in sorted(self.done.items())]
        return self.wh.spark.createDataFrame(rows, JOURNAL_SCHEMA)


def _step(journal: Journal, run_key: str, step: str, action, stop_after: tuple[str, str] | None) -> None:
    if (run_key, step) not in journal.done:
        journal.record(run_key, step, action())
    if stop_after is not None and stop_after == (run_key, step):
        raise StopRequested(f"stopped after {step} of {run_key}")


def _steps_together(journal: Journal, run_key: str, steps: list[tuple[str, Callable[[], int]]],
                    stop_after: tuple[str, str] | None) -> None:
    """Run independent steps as concurrent Spark jobs; each is journalled when it finishes.

    A stop requested after one of them takes effect once the whole group is done.
    """
    pending = [(step, action) for step, action in steps if (run_key, step) not in journal.done]
    if len(pending) > 1:
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            futures = {pool.submit(action): step for step, action in pending}
            failed = None
            for future in as_completed(futures):
                if future.exception() is None:
                    journal.record(run_key, futures[future], future.result())
                else:
                    failed = future.exception()
        if failed is not None:
            raise failed
    elif pending:
        step, action = pending[0]
        journal.record(run_key, step, action())
    if stop_after is not None and stop_after[0] == run_key and stop_after[1] in {s for s, _ in steps}:
        raise StopRequested(f"stopped after {stop_after[1]} of {run_key}")


def write_retention(wh: Warehouse, retention: DataFrame) -> int:
    """Overwrite the retention mart after checking every item has a parent in ``d_item``."""
    staged = retention.checkpoint(eager=True)
    orphans = foreign_key_check(staged, PD.read_dimension(wh, "d_item"), "item_id")
    if not orphans.isEmpty():
        missing = [r["item_id"] for r in orphans.select("item_id").limit(10).collect()]
        raise ForeignKeyViolation(f"retention items missing from d_item, e.g. {missing}")
    return wh.overwrite("mart/f_customer_retention", staged)


def _range_steps(journal: Journal, steps: dict[str, Callable[[list[dt.date]], dict[dt.date, int]]],
                 days: list[dt.date], stop_after: tuple[str, str] | None) -> None:
    """Run independent steps as concurrent Spark jobs, each for all dates from its first unfinished one on."""
    def run(step: str) -> None:
        todo = [day for day in days if (day.isoformat(), step) not in journal.done]
        if todo:
            for day, rows in steps[step](days[days.index(todo[0]):]).items():
                if day in todo:
                    journal.record(day.isoformat(), step, rows)

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for finished in [pool.submit(run, step) for step in steps]:
            finished.result()
    if stop_after is not None and stop_after[1] in steps and stop_after[0] == days[-1].isoformat():
        raise StopRequested(f"stopped after {stop_after[1]} of {stop_after[0]}")


def first_seen(orders: DataFrame, days: list[dt.date], loaded: set[dt.date]) -> DataFrame:
    """Orders ever staged with ``ds``: which of the loads of ``days`` was the first to leave them in staging.

    Earlier rows count for the first load, unless it or an earlier one removed them.
    """
    seen = F.greatest(F.coalesce("batch_date", F.lit(days[0])), F.lit(days[0]))
    removed = ST.superseded(loaded) & (F.col("event_date") <= seen)
    return orders.where(~removed & (seen <= F.lit(days[-1]))).withColumn("ds", seen)


def build_marts(wh: Warehouse, ds: dt.date, journal: Journal, keep_history: bool = False,
                stop_after: tuple[str, str] | None = None) -> None:
    """Overwrite the sales fact and the retention mart with those of ``ds``, from staging as its load left it."""
    key = ds.isoformat()
    staged = ST.read_staged(wh, "user_order_log", as_of=ds)

    def sales() -> int:
        calendar = S.d_calendar(wh.spark, CALENDAR_START, CALENDAR_END)
        return wh.overwrite("mart/f_sales", S.f_sales(staged.where(F.col("event_date") == F.lit(ds)), calendar, ds))

    _step(journal, key, "f_sales", sales, stop_after)

    def retention() -> int:
        sales_rows = journal.done.get((key, "f_sales"))
        rows = write_retention(wh, R.f_customer_retention(staged, wh.read("mart/f_sales"), ds, sales_rows))
        if keep_history:
            history = wh.read("mart/f_customer_retention").select(F.lit(ds).alias("ds"), "*")
            history.write.mode("overwrite").parquet(f"{wh.path('mart/retention_history')}/ds={key}")
        return rows

    _step(journal, key, "f_customer_retention", retention, stop_after)


def run_days(spark: SparkSession, tables_dir: str, wh: Warehouse, days: list[dt.date], journal: Journal,
             keep_history: bool = False, stop_after: tuple[str, str] | None = None) -> None:
    """The daily increments of ``days``, in order and without gaps; finished steps are skipped.

    The tables end as after one run per day.  The fact and retention tables are built for the last day alone, as each
    day overwrites them, unless every day's retention is kept.
    """
    if stop_after is not None:
        days = [day for day in days if day.isoformat() <= stop_after[0]]
    _range_steps(journal, {
        f"stage_{source}": lambda todo, s=source: ST.stage_batches(wh, s, read_table(spark, tables_dir, s), todo)
        for source in DAILY_SOURCES
    }, days, stop_after)

    def refresh(dimension: str, todo: list[dt.date]) -> dict[dt.date, int]:
        orders = ST.read_all_staged(wh, "user_order_log")
        if any(step == dimension and run < todo[0].isoformat() for run, step in journal.done):
            # The last refresh saw all that was staged before, so new keys came in these days' increments.
            orders = orders.where(F.col("batch_date") >= F.lit(todo[0]))
        loaded = ST.loaded_days(wh, "user_order_log")
        return PD.add_members_by_day(wh, first_seen(orders, todo, loaded), dimension, todo)

    _range_steps(journal, {dimension: lambda todo, d=dimension: refresh(d, todo)
                           for dimension in ("d_city", "d_item", "d_customer")}, days, stop_after)
    for day in days if keep_history else days[-1:]:
        build_marts(wh, day, journal, keep_history, stop_after)


def backfill(spark: SparkSession, tables_dir: str, wh: Warehouse, start: dt.date, end: dt.date,
             seed_dimensions: bool = True, keep_history: bool = False,
             stop_after: tuple[str, str] | None = None) -> Journal:
    """Initial load, then the daily increments from ``start`` to ``end``.

    Safe to call again on the same warehouse: finished steps are skipped, so a
    stopped backfill resumes where it stopped and a finished one changes nothing.
    """
    journal = Journal(wh)
    initial = []
    if seed_dimensions:
        initial += [(f"seed_{d}", lambda d=d: wh.overwrite(PD.dimension_table(d), spark.read.parquet(
            f"{tables_dir.rstrip('/')}/{d}.parquet"))) for d in ("d_city", "d_item", "d_customer")]
    initial += [(f"load_{s}", lambda s=s: ST.initial_load(spark, tables_dir, wh, (s,), replace=True)[s])
                for s in ("user_order_log", "user_activity_log", "customer_research", "price_log")]
    _steps_together(journal, INITIAL_KEY, initial, stop_after)
    run_days(spark, tables_dir, wh, _days(start, end), journal, keep_history, stop_after)
    return journal


def catch_up_from_csv(spark: SparkSession, landing: str, wh: Warehouse, start: dt.date, end: dt.date) -> list[dt.date]:
    """Stage full extracts and daily increments that landed as CSV files; returns the days refused.

    Full extracts are ``<landing>/full/<source>.csv``, increments ``<landing>/batch_date=<day>/<source>_inc.csv``.
    A day that lacks any of its three increments is refused before anything of it is cleared or staged, and
    listed in the table ``control/refused_days``.  Finished steps are journalled; a refused day is tried again
    by the next call, which then also stages the days after it again, so that batches stay in order.
    """
    journal = Journal(wh)
    _steps_together(journal, INITIAL_KEY, [
        (f"load_{source}", lambda s=source: ST.stage_full_extract(
            wh, s, csv_scan(spark, f"{landing}/full/{s}.csv", SOURCE_COLUMNS[s], multi_line=True), replace=True))
        for source in ST.STAGED
    ], None)
    refused, landed = [], {}
    for ds in _days(start, end):
        try:
            landed[ds] = {s: increment_scan(spark, landing, s, ds, SOURCE_COLUMNS[s], multi_line=True)
                          .withColumn("batch_date", F.lit(ds)) for s in DAILY_SOURCES}
        except FileNotFoundError:
            refused.append(ds)

    def stage(source: str, todo: list[dt.date]) -> dict[dt.date, int]:
        batches = reduce(DataFrame.unionByName, [landed[ds][source] for ds in todo])
        return ST.stage_batches(wh, source, batches, todo)

    if landed:
        _range_steps(journal, {f"stage_{s}": lambda todo, s=s: stage(s, todo) for s in DAILY_SOURCES},
                     list(landed), None)
    wh.overwrite(REFUSED_DAYS, spark.createDataFrame([(ds,) for ds in refused], "batch_date date"))
    return refused


def _retention_table(wh: Warehouse) -> DataFrame:
    return wh.read("mart/f_customer_retention")


def run_daily_increment(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                        first_day: dt.date = CATCH_UP_START, warehouse: str | None = None) -> DataFrame:
    """Retention mart after the daily run for ``ds``, earlier runs from ``first_day`` included."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "daily"))
    backfill(spark, tables_dir, wh, first_day, ds)
    return _retention_table(wh)


def run_backfill(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                 end: dt.date = BUSINESS_DATE, warehouse: str | None = None) -> DataFrame:
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "backfill"))
    backfill(spark, tables_dir, wh, start, end)
    return _retention_table(wh)


def run_backfill_restart(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                         end: dt.date = BUSINESS_DATE, stop_day: dt.date = dt.date(2026, 12, 24),
                         stop_step: str = "stage_user_order_log", warehouse: str | None = None) -> DataFrame:
    """A backfill stopped after one step of one day, then started again to the end."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "backfill-restart"))
    try:
        backfill(spark, tables_dir, wh, start, end, stop_after=(stop_day.isoformat(), stop_step))
    except StopRequested:
        pass
    backfill(spark, tables_dir, wh, start, end)
    return _retention_table(wh)


def run_retention_history(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                          end: dt.date = BUSINESS_DATE, warehouse: str | None = None) -> DataFrame:
    """The retention mart each daily run of a backfill left, tagged with its date."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "retention-history"))
    backfill(spark, tables_dir, wh, start, end, keep_history=True)
    history = wh.read("mart/retention_history")
    return history.select("ds", *[c for c in history.columns if c != "ds"])


def run_dimension_growth(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                         end: dt.date = BUSINESS_DATE, warehouse: str | None = None) -> DataFrame:
    """Members each daily run of a backfill appended to each dimension."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "dimension-growth"))
    journal = backfill(spark, tables_dir, wh, start, end)
    return (
        journal.table()
        .where(F.col("step").isin("d_city", "d_item", "d_customer") & (F.col("run_key") != INITIAL_KEY))
        .select(F.col("run_key").cast("date").alias("ds"), F.col("step").alias("dimension"),
                F.col("rows").alias("members_added"))
    )


def _staged_through(spark: SparkSession, tables_dir: str, source: str, start: dt.date, ds: dt.date,
                    warehouse: str | None) -> Warehouse:
    wh = Warehouse(spark, warehouse or new_work_dir(spark, f"stage-{source}"))
    journal = Journal(wh)
    _step(journal, INITIAL_KEY, f"load_{source}",
          lambda: ST.initial_load(spark, tables_dir, wh, (source,), replace=True)[source], None)
    _range_steps(journal, {f"stage_{source}": lambda days: ST.stage_batches(
        wh, source, read_table(spark, tables_dir, source), days)}, _days(start, ds), None)
    return wh


def run_stage_order_increment(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                              start: dt.date = CATCH_UP_START, warehouse: str | None = None) -> DataFrame:
    """Staged order log after the full extract and every increment through ``ds``."""
    wh = _staged_through(spark, tables_dir, "user_order_log", start, ds, warehouse)
    return ST.read_staged(wh, "user_order_log").drop("event_date")


def run_stage_activity_increment(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                                 start: dt.date = CATCH_UP_START, warehouse: str | None = None) -> DataFrame:
    """Staged activity log after the full extract and every increment through ``ds``."""
    wh = _staged_through(spark, tables_dir, "user_activity_log", start, ds, warehouse)
    return ST.read_staged(wh, "user_activity_log").drop("event_date")


def run_stage_research_increment(spark: SparkSession, tables_dir: str, ds: dt.date = BUSINESS_DATE,
                                 start: dt.date = CATCH_UP_START, warehouse: str | None = None) -> DataFrame:
    """Staged research after the full extract and every increment through ``ds``."""
    wh = _staged_through(spark, tables_dir, "customer_research", start, ds, warehouse)
    return ST.read_staged(wh, "customer_research")


def rebuild_marts(spark: SparkSession, wh: Warehouse, ds: dt.date, since: dt.date) -> None:
    """Bring dimensions, the sales fact and the retention mart for ``ds`` in line with what is staged now.

    Only batches from ``since`` on may have changed since the dimensions were last refreshed, so new keys are in those.
    """
    staged = ST.read_staged(wh, "user_order_log")
    changed = staged.where(F.col("batch_date") >= F.lit(since))
    for dimension in ("d_city", "d_item", "d_customer"):
        PD.add_members(wh, changed, dimension, sql_not_in=False)
    calendar = S.d_calendar(spark, CALENDAR_START, CALENDAR_END)
    rows = wh.overwrite("mart/f_sales", S.f_sales(staged.where(F.col("event_date") == F.lit(ds)), calendar, ds))
    write_retention(wh, R.f_customer_retention(staged, wh.read("mart/f_sales"), ds, rows))


def run_reload_corrected_days(spark: SparkSession, tables_dir: str, start: dt.date = CATCH_UP_START,
                              end: dt.date = BUSINESS_DATE, warehouse: str | None = None) -> DataFrame:
    """Staged order log after corrected order files replaced those of days loaded before."""
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "reload"))
    backfill(spark, tables_dir, wh, start, end)
    orders = read_table(spark, tables_dir, "user_order_log")
    corrections = read_table(spark, tables_dir, "order_corrections").where(F.col("batch_date").between(start, end))
    corrected = {r["batch_date"] for r in corrections.select("batch_date").distinct().collect()}
    if corrected:
        batches = orders.where(~F.col("batch_date").isin(corrected)).unionByName(corrections)
        ST.reload_log_days(wh, "user_order_log", batches, min(corrected), end)
        rebuild_marts(spark, wh, end, since=min(corrected))
    return ST.read_staged(wh, "user_order_log").drop("event_date")
