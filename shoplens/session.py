"""Session construction and shared work folders.

Jobs that write tables (cleaning, priced lines, models, streaming state) put
their output under a folder derived from ``spark.checkpoint.dir``, the shared
folder a cluster names for checkpoints.  Only a local session with no such
setting gets a fresh local folder, so tests and laptop runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every shoplens job relies on: UTC wall times, adaptive execution
# with skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings shoplens expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a fresh local folder; a cluster session
    without one is an error, because executors cannot share a local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share")
    root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/shoplens/{name}-{uuid.uuid4().hex[:12]}"


#: With this setting, Spark deletes the shuffle files of a query when the query ends.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, tidy: bool = False) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Cuts the lineage, so that later stages neither recompute ``df`` nor lose it
    with an executor, and gives the planner its true size for join choices.
    With ``tidy``, what was shuffled to make ``df`` leaves the disks at once.
    """
    path, conf = job_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(TIDY, "false")
    if tidy:
        conf.set(TIDY, "true")
    try:
        df.write.parquet(path)
    finally:
        if tidy:
            conf.set(TIDY, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
