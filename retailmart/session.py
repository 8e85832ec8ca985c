"""Session settings and the shared working folder for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI casts so decimal overflow raises, adaptive
# execution for runtime join and skew handling, and a fixed time zone since
# all timestamps are zone-less.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "retailmart",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Local folders list fast; a listing job per read only pays off on remote storage.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    })
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only when the session leaves it unset (local runs and tests) is a fresh
    local folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to storage that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailmart-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/retailmart-{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 256 << 20,
                           minimum: int = 8, maximum: int = 100_000) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``.

    Adaptive execution merges small shuffle partitions and splits skewed ones,
    but never raises the initial count; so on large inputs it should start
    from about one partition per ``target_partition_bytes`` of input.
    """
    wanted = -(-max(input_bytes, 0) // target_partition_bytes)
    return int(min(max(wanted, minimum), maximum))


def cluster_conf(input_bytes: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of source tables.

    ``checkpoint_dir`` must be shared storage every executor can reach; the
    jobs cut lineage there and keep their warehouse tables below it.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": str(32 << 20),
    }
