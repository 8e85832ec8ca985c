"""Structured Streaming over delivered extract files.

Deliveries land as files in a folder, the full extract first and then one
increment per business date.  Each stream reads that folder
with the file source and keeps its progress in a checkpoint, so a stopped
stream restarts where it left off.

Deliveries may come in any number of files, and Spark decides which files
share a micro-batch.  So a micro-batch only writes its own candidates: for each
key the first rows it holds in delivery order (full extract, then batch date,
then source id).  Which candidate is first of all is decided afterwards: for
orders once at the end of a run, else when the result is read.  The result
therefore does not depend on how files are grouped or in which order they
arrive, and no micro-batch reads earlier output again.
``foreachBatch`` writes into a partition named after the micro-batch id, so a
micro-batch replayed after a failure overwrites its own partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.functions.expressions import event_date, is_refund, signed_amount
from retailmart.operators.cleaning import dedup_keep_first
from retailmart.schemas import ORDER_COLUMNS, spark_type, struct_of
from retailmart.sources.warehouse import Warehouse

EPOCH = "epoch"
ORDER_DELIVERY_SCHEMA = struct_of([("id", "bigint")] + ORDER_COLUMNS + [("batch_date", "date")])
ACTIVITY_DELIVERY_SCHEMA = struct_of([
    ("id", "bigint"), ("uniq_id", "string"), ("date_time", "timestamp_ntz"), ("customer_id", "bigint"),
    ("action", "string"), ("batch_date", "date"),
])
LISTING_SCHEMA = struct_of([
    ("path", "string"), ("file_name", "string"), ("batch_date", "date"), ("length", "bigint"),
    ("modified_at", "timestamp_ntz"),
])


def delivery_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of rows from Parquet delivery files under ``landing``; all new files at once unless limited."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything delivered so far, then stop; progress stays in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _delivery_rank(df: DataFrame) -> DataFrame:
    return df.withColumn("_full", F.when(F.col("batch_date").isNull(), 0).otherwise(1))


def _write_epoch(wh: Warehouse, table: str, rows: DataFrame, epoch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{wh.path(table)}/{EPOCH}={epoch_id}")


STAGED_ORDERS = "stream/user_order_log"
STAGED_ORDERS_SCHEMA = struct_of([("id", "bigint")] + ORDER_COLUMNS + [("batch_date", "date"), (EPOCH, "bigint")])


def first_deliveries(rows: DataFrame) -> DataFrame:
    """The first row of each ``uniq_id`` in delivery order, and every row without one."""
    ranked = _delivery_rank(rows)
    first = dedup_keep_first(ranked.where(F.col("uniq_id").isNotNull()), "uniq_id", ["_full", "batch_date", "id"])
    return first.unionByName(ranked.where(F.col("uniq_id").isNull())).drop("_full")


def stage_order_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                       files_per_batch: int | None = None, settle: bool = True) -> None:
    """Stage the order deliveries, for :func:`staged_order_stream` and :func:`daily_sales_totals` to read.

    With ``settle`` the run ends by :func:`settle_orders`.  Frequent small runs can leave that to a later one.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(wh, STAGED_ORDERS, first_deliveries(batch), epoch_id)

    run_to_end(delivery_stream(spark, landing, ORDER_DELIVERY_SCHEMA, files_per_batch), handle, checkpoint)
    if settle:
        settle_orders(wh)


SETTLED_ORDERS = "stream/settled_orders"


def _settled_and_new(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The orders last settled, and the candidates that later micro-batches wrote."""
    last = max(wh.marks(SETTLED_ORDERS), key=_last_epoch, default="-1.none")
    staged = wh.read(STAGED_ORDERS, STAGED_ORDERS_SCHEMA)
    return (wh.read(f"{SETTLED_ORDERS}/{last}", STAGED_ORDERS_SCHEMA),
            staged.where(F.col(EPOCH) > _last_epoch(last)))


def _last_epoch(folder: str) -> int:
    return int(folder.split(".")[0])


def settle_orders(wh: Warehouse) -> None:
    """Decide which delivery of each order counts so far, so that readers need not.

    Every call that finds new deliveries writes the orders into a new folder, and readers move there once it is
    complete.  Older folders stay for those still reading them.
    """
    settled, new = _settled_and_new(wh)
    newest = new.agg(F.max(EPOCH)).first()[0]
    if newest is not None:
        folder = f"{newest}.{uuid.uuid4().hex[:12]}"
        first_deliveries(settled.unionByName(new)).write.parquet(wh.path(f"{SETTLED_ORDERS}/{folder}"))
        wh.mark(SETTLED_ORDERS, [folder])


def staged_order_stream(wh: Warehouse) -> DataFrame:
    """Each order event delivered so far once, as its first delivery had it."""
    settled, new = _settled_and_new(wh)
    orders = settled if new.isEmpty() else first_deliveries(settled.unionByName(new))
    return orders.drop("id", EPOCH)


def daily_sales_totals(wh: Warehouse) -> DataFrame:
    """Signed sales per event day over everything staged so far; late rows count toward their own day."""
    dated = staged_order_stream(wh).where(F.col("date_time").isNotNull())
    return dated.groupBy(event_date("date_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_refund("status")).alias("refunds"),
        F.sum(signed_amount("payment_amount", "status")).cast("decimal(24,2)").alias("net_revenue"),
    )


ITEM_MEMBERS = "stream/d_item"
ITEM_MEMBERS_SCHEMA = struct_of([("item_id", "int"), ("item_name", "string"), ("batch_date", "date"),
                                 (EPOCH, "bigint")])


def first_members(rows: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs of each item in the first delivery that holds the item."""
    pairs = _delivery_rank(rows.where(F.col("item_id").isNotNull()).select("item_id", "item_name", "batch_date").distinct())
    ranked = pairs.withColumn("_order", F.struct("_full", "batch_date"))
    firsts = ranked.groupBy("item_id").agg(F.min("_order").alias("_first"))
    in_first = ranked.join(firsts, "item_id").where(F.col("_order").eqNullSafe(F.col("_first")))
    return in_first.select("item_id", "item_name", "batch_date")


def grow_item_members(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Grow an item dimension from the order deliveries.

    An item's members are its distinct (id, name) pairs in the first delivery
    that contains the item; names seen in later deliveries never enter.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(wh, ITEM_MEMBERS, first_members(batch), epoch_id)

    run_to_end(delivery_stream(spark, landing, ORDER_DELIVERY_SCHEMA, files_per_batch), handle, checkpoint)


def item_members(wh: Warehouse) -> DataFrame:
    return first_members(wh.read(ITEM_MEMBERS, ITEM_MEMBERS_SCHEMA)).withColumnRenamed("batch_date", "first_batch")


NULL_COUNTS = "stream/customer_null_counts"


def count_customer_nulls(spark: SparkSession, landings: dict[str, str], wh: Warehouse, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Rows and rows without a customer per (log, delivered batch), as a streaming aggregate.

    The running counts live in the stream's state store; every micro-batch
    rewrites the small result table with the complete current counts.
    """
    streams = []
    for table, landing in landings.items():
        schema = ORDER_DELIVERY_SCHEMA if table == "user_order_log" else ACTIVITY_DELIVERY_SCHEMA
        streams.append(delivery_stream(spark, landing, schema, files_per_batch)
                       .select(F.lit(table).alias("table_name"), "batch_date", "customer_id"))
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    counts = merged.groupBy("table_name", "batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(wh.path(NULL_COUNTS))

    query = (counts.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def customer_null_counts(wh: Warehouse) -> DataFrame:
    return wh.read(NULL_COUNTS)


LANDED = "stream/landed_files"
LANDED_SCHEMA = struct_of([("path", "string"), ("file_name", "string"), ("batch_date", "date"),
                           ("length", "bigint"), ("modified_at", "timestamp_ntz"), (EPOCH, "bigint")])


def land_new_files(spark: SparkSession, listing_landing: str, wh: Warehouse, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Land each listed file path once, from a stream of file listings.

    A path's first listing row (by ``modified_at``, then path) lands; later
    rows for a landed path, such as a rewrite, are ignored.  Empty and
    unexpected files land like any other.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(wh, LANDED, _first_listings(batch), epoch_id)

    run_to_end(delivery_stream(spark, listing_landing, LISTING_SCHEMA, files_per_batch), handle, checkpoint)


def _first_listings(rows: DataFrame) -> DataFrame:
    return dedup_keep_first(rows.where(F.col("path").isNotNull()), "path", ["modified_at", "length", "file_name"])


def landed_files(wh: Warehouse) -> DataFrame:
    return _first_listings(wh.read(LANDED, LANDED_SCHEMA)).drop(EPOCH)


def land_csv_files(spark: SparkSession, source: str, dest: str, columns: list[tuple[str, str]],
                   checkpoint: str) -> None:
    """Land headed CSV extracts from ``source`` into Parquet at ``dest``, each file once.

    The file source remembers every path it has processed in ``checkpoint``,
    so a file rewritten under a landed name is not landed again and a restart
    lands only files it has not seen.  Headers are checked against
    ``columns`` (``enforceSchema=False``); each row keeps the path it came from.
    """
    from retailmart.sources.csv import CSV_OPTIONS, READ_NULL_MARKER

    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in columns])
    stream = (spark.readStream.options(**CSV_OPTIONS).option("enforceSchema", "false")
              .option("nullValue", READ_NULL_MARKER)
              .schema(text_schema).csv(source))
    typed = stream.select(*[F.col(n).cast(spark_type(t)).alias(n) for n, t in columns],
                          F.col("_metadata.file_path").alias("source_file"))
    query = (typed.writeStream.format("parquet").option("path", dest).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
