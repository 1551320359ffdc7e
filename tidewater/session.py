"""Session settings for warehouse jobs, and the shared folder jobs write scratch data to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep plans adaptive at any size: AQE re-plans joins from runtime sizes
# (turning a sort-merge join into a broadcast only when the measured side is small),
# coalesces small shuffle partitions and splits skewed ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state lives in RocksDB off the JVM heap, and each micro-batch checkpoints only its
    # changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tidewater",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset so the submitter decides; size
    ``shuffle_partitions`` to the data (AQE coalesces downwards from it).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    It is the cluster's ``spark.checkpoint.dir``, or else the checkpoint folder that the
    application has set. Only a local-mode session without either gets a fresh temporary
    folder, so that laptops and tests work unchanged. The context's checkpoint folder is set
    only where there is none.
    """
    current = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs keep checkpoints and "
                "scratch tables there"
            )
        root = tempfile.mkdtemp(prefix="tidewater-")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name under the work root that no earlier run used."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
