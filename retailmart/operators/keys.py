"""Key-based joins: NOT IN membership, foreign keys, cascades and known-key gates.

All are equi-joins (anti or semi) so the planner can hash-partition both
sides on the key, broadcast a side whose size statistics are small, and split
skewed keys at run time.  None uses a nested-loop or Cartesian join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _has_rows(df: DataFrame) -> bool:
    return not df.isEmpty()


def anti_join_keeping_nulls(left: DataFrame, keys: DataFrame, key: str, key_alias: str) -> DataFrame:
    """``left`` rows whose ``key`` is not among ``keys[key_alias]``; NULL keys are kept.

    NULL keys can never match, so those rows bypass the join: in a shuffled
    join they would all hash to one task, however many there are.
    """
    present = left.where(F.col(key).isNotNull())
    kept = present.join(keys, present[key] == keys[key_alias], "left_anti")
    return kept.unionByName(left.where(F.col(key).isNull()))


def unseen_keys(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN the dimension's key values (SQL rules).

    * empty dimension: every row qualifies, NULL keys included;
    * dimension holding a NULL key: no row qualifies;
    * otherwise rows with a non-NULL key absent from the dimension qualify.

    The two NULL cases are decided by two short-circuiting probes of the
    dimension (each stops at its first row); the general case is a plain
    anti-join, which unlike Spark's null-aware subquery rewrite does not need
    to broadcast the dimension.
    """
    dk = dim_key or key
    keys = dim.select(F.col(dk).alias("_dim_key"))
    if not _has_rows(keys):
        return df
    if _has_rows(keys.where(F.col("_dim_key").isNull())):
        return df.limit(0)
    present = keys.where(F.col("_dim_key").isNotNull())
    candidates = df.where(F.col(key).isNotNull())
    return candidates.join(present, candidates[key] == present["_dim_key"], "left_anti")


def absent_keys(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows with a non-NULL ``key`` that no dimension row carries; NULLs in the dimension do not block."""
    present = dim.where(F.col(key).isNotNull()).select(F.col(key).alias("_dim_key"))
    candidates = df.where(F.col(key).isNotNull())
    return candidates.join(present, candidates[key] == present["_dim_key"], "left_anti")


def foreign_key_check(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row; any row here must block a write."""
    return absent_keys(child, parent, key)


def cascade_delete(child: DataFrame, deleted_parents: DataFrame, key: str) -> DataFrame:
    """Child rows left after removing those of deleted parents, as ON DELETE CASCADE would."""
    gone = deleted_parents.where(F.col(key).isNotNull()).select(F.col(key).alias("_gone_key"))
    return anti_join_keeping_nulls(child, gone, key, "_gone_key")


# Largest key set broadcast to cut a large table down to the rows that can matter.
CUT_BROADCAST_ROWS = 1_000_000


def cut_to_keys(big: DataFrame, keys: DataFrame, columns: list[str], key_rows: int | None) -> DataFrame:
    """Rows of ``big`` whose ``columns`` occur in ``keys``, when that cut is cheap; else ``big`` unchanged.

    With ``key_rows`` known and within :data:`CUT_BROADCAST_ROWS`, the distinct
    keys are broadcast and ``big`` is semi-joined to them map-side, so rows
    that cannot matter never reach a shuffle.  The caller's later join or
    aggregate gives the same result either way.
    """
    if key_rows is None or key_rows > CUT_BROADCAST_ROWS:
        return big
    return big.join(F.broadcast(keys.select(*columns).distinct()), columns, "left_semi")


# Largest batch whose keys are broadcast to find which of them are already
# staged; 36-character keys keep that broadcast within a few tens of MB.
KEY_FILTER_BROADCAST_ROWS = 500_000


def keys_among(known: DataFrame, batch: DataFrame, key: str, batch_rows: int) -> DataFrame:
    """``known`` without rows whose ``key`` the batch lacks; a batch of few rows has its keys broadcast.

    The history of keys is then scanned but never shuffled.  For larger batches both sides are partitioned by key; each
    task holds its share of the batch's keys and streams the history past them, which needs no sorting.
    """
    present = known.where(F.col(key).isNotNull())
    wanted = batch.where(F.col(key).isNotNull()).select(key)
    if batch_rows > KEY_FILTER_BROADCAST_ROWS:
        return present.join(wanted.hint("shuffle_hash"), key, "left_semi")
    return present.join(F.broadcast(wanted.distinct()), key, "left_semi")


def skip_known_rows(batch: DataFrame, staged: DataFrame, key: str = "uniq_id",
                    batch_rows: int | None = None) -> DataFrame:
    """Batch rows whose ``key`` is NULL or not yet staged; repeats within the batch stay.

    The staged side holds every key ever loaded.  When the caller knows the
    batch's row count and it is within :data:`KEY_FILTER_BROADCAST_ROWS`, the
    batch's keys are broadcast and the staged keys are cut to them map-side,
    so the history is scanned but never shuffled; the anti-join then runs
    against that small set.  Otherwise both sides are hash-partitioned on the key.
    """
    known = staged.where(F.col(key).isNotNull()).select(F.col(key).alias("_known_key"))
    if batch_rows is not None and batch_rows <= KEY_FILTER_BROADCAST_ROWS:
        wanted = F.broadcast(batch.where(F.col(key).isNotNull()).select(F.col(key).alias("_known_key")).distinct())
        known = F.broadcast(known.join(wanted, "_known_key", "left_semi").distinct())
    return anti_join_keeping_nulls(batch, known, key, "_known_key")


def conflicting_rows(batch: DataFrame, staged: DataFrame, key: str = "uniq_id") -> DataFrame:
    """Batch rows whose non-NULL ``key`` is already staged."""
    known = staged.where(F.col(key).isNotNull()).select(F.col(key).alias("_known_key"))
    return batch.join(known, batch[key] == known["_known_key"], "left_semi")


def append_unless_conflict(batch: DataFrame, staged: DataFrame, key: str = "uniq_id",
                           mode: str = "batch") -> DataFrame:
    """The rows to append: ``mode='batch'`` gives nothing when any key is known, ``'rows'`` drops only clashes."""
    if mode == "rows":
        return skip_known_rows(batch, staged, key)
    if mode != "batch":
        raise ValueError(f"mode must be 'batch' or 'rows', not {mode!r}")
    if _has_rows(conflicting_rows(batch, staged, key)):
        return batch.limit(0)
    return batch
