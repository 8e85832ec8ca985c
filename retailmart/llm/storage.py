"""Intermediate tables, written once to the shared checkpoint folder so that no later step recomputes them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailmart.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    Any executor can read the files again, so losing the one that wrote them costs nothing.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
