"""Session helpers: a tuned SparkSession for command-line use and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Trip times are wall-clock values, so the
# session zone is pinned to UTC to keep any zone-aware step deterministic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Large inputs: 256 MB scan splits and shuffle partitions sized by AQE
    # towards 256 MB keep task counts manageable on tens of terabytes.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "tripflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass no master and let spark-submit decide, and set
    ``spark.sql.shuffle.partitions`` high (AQE merges small partitions);
    locally, pass e.g. "local[8]".
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; jobs write their tables
    and streaming checkpoints below it.  Only when the setting is absent (a
    local session, as in tests) is a fresh local folder made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tripflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then costs a re-read of the checkpoint, not a recomputation
    of everything upstream.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tripflow-work/{label}-{uuid.uuid4().hex[:12]}"


def fresh_namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new catalog namespace rooted in a new folder below the shared root: (name, folder)."""
    folder = work_dir(spark, label)
    name = f"tripflow_{label.replace('-', '_')}_{folder.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{folder}'")
    return name, folder
