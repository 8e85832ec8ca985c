"""Landing folders: increment scans, file listings, landing each CSV file once, and rollup properties."""

import datetime as dt
import os
import time

import pytest
from retailmart.streaming.deliveries import land_csv_files

COLUMNS = [("uniq_id", "string"), ("customer_id", "bigint"), ("status", "string")]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_csv_files_land_once_even_when_rewritten(spark, tmp_path):
    # Made-up extract files; one is rewritten under the same name after landing.
    src, dest, ckpt = str(tmp_path / "src"), str(tmp_path / "dest"), str(tmp_path / "ckpt")
    _write(f"{src}/a.csv", "uniq_id,customer_id,status\nu1,1,shipped\n")
    land_csv_files(spark, src, dest, COLUMNS, ckpt)
    time.sleep(1.1)
    _write(f"{src}/a.csv", "uniq_id,customer_id,status\nu1,1,refunded\nu9,9,shipped\n")
    _write(f"{src}/b.csv", "uniq_id,customer_id,status\nu2,2,shipped\n")
    land_csv_files(spark, src, dest, COLUMNS, ckpt)
    landed = sorted((r.uniq_id, r.status) for r in spark.read.parquet(dest).collect())
    assert landed == [("u1", "shipped"), ("u2", "shipped")]
