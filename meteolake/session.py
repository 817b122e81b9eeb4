"""Session settings and the shared working folder of a job.

Jobs that store tables (statistics, loads, exports) write below the folder
the cluster names in ``spark.checkpoint.dir``: it is shared by all executors,
so tables written there survive the loss of any one of them.  Only when the
setting is absent (a local session, as in tests) does the library pick a
fresh local folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session should carry for the library's plans: adaptive execution
# (runtime coalescing toward ~128 MB partitions, skew-join splitting, broadcast
# conversion from measured sizes) and UTC session time, so that timestamps
# print the same everywhere (dates are never shifted in any case).  Streams keep
# their state in RocksDB on local disk, not in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "meteolake", master: str | None = None,
            shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings applied.

    ``shuffle_partitions`` sets the initial number of shuffle partitions;
    size it to the shuffled bytes divided by about 128 MB (adaptive execution
    coalesces small ones at run time but does not split large ones, apart
    from skewed join partitions).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def require_local(master: str) -> None:
    """Fail unless all tasks of a session with this master run on one machine."""
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"spark.checkpoint.dir must name a folder that all machines of {master} share")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local session gets a
    new local folder; on a cluster that is an error, because each machine would
    write to a disk of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        require_local(spark.sparkContext.master)
        root = tempfile.mkdtemp(prefix="meteolake-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
