"""Daily staging, dimension growth and retention of a backfill, against a brute-force rendering of the rules."""

import datetime as dt

import pytest

from retailmart.plans import jobs, staging
from retailmart.sources.warehouse import Warehouse
from tests.compare import normalized
from tests.conftest import tables_dir

START, END = dt.date(2026, 12, 18), dt.date(2026, 12, 31)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_corrected_days_end_like_a_first_run(spark, tmp_path):
    """Reload corrected days, and compare with staging tables in which those files had come at first."""
    folder = tables_dir("sf0.001")
    wh = str(tmp_path / "reload")
    reloaded = _rows(jobs.run_reload_corrected_days(spark, folder, warehouse=wh))
    orders, fixed = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("user_order_log", "order_corrections"))
    days = [r[0] for r in fixed.select("batch_date").distinct().collect()]
    first = orders.where(~orders.batch_date.isin(days) | orders.batch_date.isNull()).unionByName(fixed)
    first.write.parquet(str(tmp_path / "tables" / "user_order_log.parquet"))
    assert reloaded == _rows(jobs.run_stage_order_increment(spark, str(tmp_path / "tables")))
    keys = [r[0] for r in reloaded if r[0] is not None]
    assert len(keys) == len(set(keys))


def test_a_load_that_fails_is_not_doubled_by_the_next_run(spark, tmp_path, monkeypatch):
    folder, wh = tables_dir("sf0.001"), Warehouse(spark, str(tmp_path / "wh"))
    load = staging.initial_load

    def broken(spark, tables, wh, sources, replace=False):
        counts = load(spark, tables, wh, sources, replace)
        if "user_order_log" in sources:
            raise OSError("made-up failure after the write")
        return counts

    monkeypatch.setattr(staging, "initial_load", broken)
    with pytest.raises(OSError, match="made-up"):
        jobs.backfill(spark, folder, wh, START, START)
    monkeypatch.setattr(staging, "initial_load", load)
    jobs.backfill(spark, folder, wh, START, START)
    clean = Warehouse(spark, str(tmp_path / "clean"))
    jobs.backfill(spark, folder, clean, START, START)
    for source in staging.STAGED:
        assert _rows(staging.read_staged(wh, source)) == _rows(staging.read_staged(clean, source))


def test_an_item_without_a_parent_leaves_the_retention_mart_as_it_was(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("mart/d_item", spark.createDataFrame([(1, "known")], "item_id int, item_name string"))
    known = spark.createDataFrame([(1, 10)], "item_id int, new_customers_count bigint")
    jobs.write_retention(wh, known)
    with pytest.raises(jobs.ForeignKeyViolation, match="7"):
        jobs.write_retention(wh, known.union(spark.createDataFrame([(7, 3)], known.schema)))
    assert _rows(wh.read("mart/f_customer_retention")) == _rows(known)
