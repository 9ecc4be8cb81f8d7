"""Session settings and the shared work folder.

Jobs never create their own session; the caller passes one in.  ``build_session`` is the
configuration we recommend for running the jobs, and ``work_dir`` hands out fresh folders under
the shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job assumes: adaptive execution re-plans joins from measured sizes (a side
# becomes a broadcast only when it is measured under the threshold), coalesces small shuffle
# partitions and splits skewed ones; times are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # streaming state lives in RocksDB, on local disk and off the JVM heap, and is snapshotted to
    # the checkpoint
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(shuffled_bytes: int, target_bytes: int = 256 * 1024 ** 2, minimum: int = 8,
                           maximum: int = 50_000) -> int:
    """A starting number of shuffle partitions for the bytes that the largest shuffle moves (after
    column pruning and partial sums, not the input): one per ``target_bytes``.  Spark's driver tracks
    every partition for every map task, so beyond ``maximum`` the partitions grow instead."""
    return min(maximum, max(minimum, -(-shuffled_bytes // target_bytes)))


def build_session(master: str = "local[*]", app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    On a cluster leave ``master`` to the launcher and size ``shuffle_partitions`` so that one
    partition holds about 256 MB of shuffled data (see ``shuffle_partitions_for``); adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder, for one run of one job."""
    return f"{checkpoint_root(spark)}/cartwheel/{name}-{uuid.uuid4().hex[:12]}"
