"""Path-based Parquet tables under one root folder.

Every table is a folder ``<root>/<schema>/<table>``.  Writes go through
Spark's own writers (append, overwrite, partition overwrite); nothing here
deletes files by hand.  The root should live on shared storage, normally
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.session import checkpoint_root


class Warehouse:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Jobs cut lineage with checkpoint(); make sure the session has a folder for it.
        checkpoint_root(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """A table exists once a write has committed (its ``_SUCCESS`` marker is present)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        marker = jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
        return bool(marker.getFileSystem(conf).exists(marker))

    def has_files(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return bool(p.getFileSystem(conf).exists(p))

    def marks(self, name: str) -> set[str]:
        """Names of the marks set on a table; replacing the whole table takes them away with its files."""
        fs, folder = self._marks_of(name)
        return {status.getPath().getName() for status in fs.listStatus(folder)} if fs.exists(folder) else set()

    def mark(self, name: str, marks: list[str]) -> None:
        """Remember something about a table's content in empty files beside it, which cost no job."""
        fs, folder = self._marks_of(name)
        for mark in marks:
            fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, mark), True).close()

    def _marks_of(self, name: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_marks")
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; a table never written reads as empty when a schema is given."""
        if schema is not None:
            if not self.has_files(name):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace the whole table; an empty result leaves an empty table.  Returns rows written."""
        return self._write(name, df, "overwrite", partition_by)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Append rows, creating the table when missing.  Returns rows appended."""
        return self._write(name, df, "append", partition_by)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> int:
        """Replace exactly the partitions that ``df`` has rows for; others stay."""
        return self._write(name, df, "overwrite", partition_by, dynamic=True)

    def _write(self, name: str, df: DataFrame, mode: str, partition_by: list[str] | None,
               dynamic: bool = False) -> int:
        obs = Observation()
        if partition_by:
            # Cluster rows by partition so each partition gets few, evenly sized files;
            # adaptive execution merges small partitions and splits large ones.
            df = df.hint("rebalance", *partition_by)
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode(mode)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return int(obs.get.get("rows", 0) or 0)
