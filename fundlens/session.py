"""Session helpers: a local session for tests and tools, and the shared folder
where jobs write their tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every fundlens session wants.  AQE re-plans joins, coalesces small
# shuffles and splits skewed partitions (a few investors sit in a large share
# of all round investments); timestamps are UTC.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint every materialized round; let Spark delete
    # checkpoint files once the frames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fundlens") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a folder every executor can
    reach).  Only a local-mode session without the setting gets a fresh
    folder of its own.
    """
    path = _conf(spark, "spark.checkpoint.dir")
    if path is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running jobs"
            )
        path = tempfile.mkdtemp(prefix="fundlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files that no DataFrame uses
    any more.

    Spark does so when the driver's JVM collects garbage. A driver that has
    little to do itself may put that off for half an hour, while the files of
    finished rounds of an iterative job pile up on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def output_root(spark: SparkSession) -> str:
    """Folder that receives written tables.

    ``fundlens.output.dir`` wins when set; otherwise tables go below the
    shared checkpoint folder.
    """
    path = _conf(spark, "fundlens.output.dir")
    if path:
        return path.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/fundlens-tables"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the output root (one per run)."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, so stateful jobs (merged tables,
    stream checkpoints) over different inputs keep separate state."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
