"""Staging many days in one pass, and any day again, against the rules applied one day after another."""

import datetime as dt
import random

from retailmart.operators import cleaning, keys
from retailmart.operators.cleaning import dedup_keep_first
from retailmart.plans import staging as ST
from retailmart.schemas import ACTIVITY_COLUMNS
from retailmart.sources.warehouse import Warehouse

LOG = "user_activity_log"
FIRST = dt.date(2026, 12, 18)
DAYS = [FIRST + dt.timedelta(days=i) for i in range(6)]
SCHEMA = "id bigint, " + ", ".join(f"{name} {kind.replace('varchar', 'string').split('(')[0]}"
                                   for name, kind in ACTIVITY_COLUMNS) + ", batch_date date"


def delivery(number, key, event_day, batch):
    """A made-up site action; the action tells one delivery from another."""
    at = dt.datetime.combine(event_day, dt.time(9)) if event_day else None
    return (number, key, at, 1, f"action {number}", batch)


def day_by_day(rows):
    """Identifying (key, action) of what is staged in the end, one day after another."""
    staged = []
    for batch in [None, *DAYS]:
        staged = [r for r in staged if batch is None or r[2] is None or r[2].date() != batch]
        held = {r[1] for r in staged if r[1] is not None}
        firsts = {}
        for r in sorted((r for r in rows if r[5] == batch), key=lambda r: r[0]):
            firsts.setdefault(r[1], r)
        staged += [r for key, r in firsts.items() if key not in held]
    return sorted((str(r[1]), r[4], str(r[5])) for r in staged)


def staged_rows(wh):
    return sorted((str(r.uniq_id), r.action, str(r.batch_date)) for r in ST.read_staged(wh, LOG).collect())


def load(spark, wh, rows, days_at_once):
    table = spark.createDataFrame(rows, SCHEMA)
    ST.stage_full_extract(wh, LOG, table.where("batch_date is null"), replace=True)
    for i in range(0, len(DAYS), days_at_once):
        ST.stage_log_batches(wh, LOG, table, DAYS[i:i + days_at_once])
    return table


def test_an_early_row_holds_its_key_until_its_day_also_when_loaded_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [delivery(1, "u", DAYS[3], DAYS[0]), delivery(2, "u", DAYS[1], DAYS[1])]
    table = load(spark, wh, rows, len(DAYS))
    assert staged_rows(wh) == day_by_day(rows) == []
    ST.reload_log_days(wh, LOG, lambda day: ST.source_batch(table, day), DAYS[1], DAYS[-1])
    assert staged_rows(wh) == []


def test_first_load_rerun_and_reload_give_the_same_rows(spark, tmp_path):
    made_up = random.Random(11)
    rows = []
    for key in [*(f"k{i}" for i in range(400)), None, None]:
        for batch in made_up.sample([None, *DAYS], made_up.randint(1, 4)):
            for _ in range(made_up.choice([1, 1, 2])):
                near = (batch or FIRST) + dt.timedelta(days=made_up.choice([-3, -1, 0, 0, 0, 1, 2, 4]))
                rows.append(delivery(len(rows), key, near if made_up.random() < 0.95 else None, batch))
    rows = [r for r in rows if r[5] != DAYS[4]]  # one increment is empty
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = load(spark, wh, rows, 4)
    expected = day_by_day(rows)
    assert staged_rows(wh) == expected
    ST.stage_log_batches(wh, LOG, table, [DAYS[1]])
    assert staged_rows(wh) == expected
    ST.reload_log_days(wh, LOG, lambda day: ST.source_batch(table, day), DAYS[2], DAYS[-1])
    assert staged_rows(wh) == expected
    # A corrected file for one day: some events are withdrawn, others come on another day.
    fixed = [r if r[5] != DAYS[2] else delivery(r[0], r[1], DAYS[r[0] % 6], DAYS[2]) for r in rows
             if r[5] != DAYS[2] or r[0] % 3]
    corrected = spark.createDataFrame(fixed, SCHEMA)
    ST.reload_log_days(wh, LOG, lambda day: ST.source_batch(corrected, day), DAYS[2], DAYS[-1])
    assert staged_rows(wh) == day_by_day(fixed) != expected


def test_full_extract_shuffles_only_rows_of_repeated_keys(spark, monkeypatch):
    rows = [(i, f"k{i % 90}" if i % 10 else None, i) for i in range(100)] + [(99, "k9", 99)]
    df = spark.createDataFrame(rows, "id long, uniq_id string, customer_id long").repartition(5)
    cleaned = ST.clean_extract(df, "user_activity_log")
    assert "LeftAnti" in cleaned._jdf.queryExecution().executedPlan().toString()
    expected = sorted(map(tuple, dedup_keep_first(df).drop("id").collect()), key=str)
    assert sorted(map(tuple, cleaned.collect()), key=str) == expected
    monkeypatch.setattr(cleaning, "REPEATED_KEYS_BROADCAST", 1)
    cleaned = ST.clean_extract(df, "user_activity_log")
    assert "LeftAnti" not in cleaned._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, cleaned.collect()), key=str) == expected


def test_only_the_keys_of_a_large_batch_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(keys, "KEY_FILTER_BROADCAST_ROWS", 1)
    known = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "uniq_id string, n int")
    batch = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "uniq_id string")
    found = keys.keys_among(known, batch, "uniq_id", batch.count())
    assert sorted(map(tuple, found.collect())) == [("a", 1), ("a", 2)]
