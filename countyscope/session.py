"""Session construction and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics, adaptive execution (partition
# coalescing and skew-join splitting at run time), UTC session time, no UI, and
# checkpoints that Spark removes once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _expose_package_to_local_workers() -> None:
    """Let local Python workers import this package wherever the driver was started.

    Pandas functions refer to this package's modules by name, so every Python worker
    must be able to import it. Local workers inherit the environment of the JVM, which
    inherits ours; on a cluster the package is shipped with ``--py-files`` instead.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = os.environ.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)


def shuffle_setting(master: str, shuffle_partitions: int | None) -> dict[str, str]:
    """The number of shuffle partitions to set: as given, 8 on a local master, else the cluster's own."""
    if shuffle_partitions is None and master.startswith("local") and not master.startswith("local-cluster"):
        shuffle_partitions = 8
    return {} if shuffle_partitions is None else {"spark.sql.shuffle.partitions": str(shuffle_partitions)}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "countyscope",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the number of shuffle partitions stays as the cluster sets it, unless given.
    """
    if master.startswith("local"):
        _expose_package_to_local_workers()
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = DEFAULT_CONF | shuffle_setting(master, shuffle_partitions)
    if master.startswith("local"):
        conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor can reach.

    It comes from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh private folder (tests, notebooks); a cluster session without
    it is an error, because a machine-local folder would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="countyscope-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


@contextmanager
def work_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in the shared work folder, removed at the end with all that was written there."""
    path = f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        remote = spark._jvm.org.apache.hadoop.fs.Path(path)
        remote.getFileSystem(spark._jsc.hadoopConfiguration()).delete(remote, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where one intermediate table feeds several passes (statistics, then a
    scan; a model fit, then scoring), so the upstream plan runs once and a lost
    executor only recomputes from the checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_work_dir(df.sparkSession), "rdd"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared work folder.

    For tables of very many rows: columns take a fraction of the room that a checkpoint's rows do.
    """
    path = f"{shared_work_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
