"""Row-by-row rendering of the daily staging rules in DuckDB, used as a brute-force check.

It follows the rules literally, one statement per rule and one day at a time,
with no partitioning or incremental shortcuts.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb

LOGS = {
    "user_order_log": "uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, "
                      "item_name, quantity, payment_amount, status, batch_date",
    "user_activity_log": "uniq_id, date_time, customer_id, action, batch_date",
}


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
