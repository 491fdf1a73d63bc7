"""Session settings and the shared working folder.

Jobs that write intermediate tables, checkpoints or outputs put them under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by every executor, so a lost executor's
work can be recomputed from it.  Only a local-mode session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this package.  The session time zone is pinned so that
# date/time arithmetic and text formatting do not depend on the machine the driver runs on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode without that setting, a fresh temporary folder is created and registered as the
    session's checkpoint folder.  On a cluster the setting is required: a machine-local folder
    would not survive the loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that Spark itself uses for ``path``, and the path as it knows it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def materialize(df, label: str):
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    This cuts the lineage like a checkpoint (a lost executor's work is re-read, not recomputed)
    and computes ``df`` once; Parquet keeps its columns typed and prunable.
    """
    path = f"{run_folder(df.sparkSession, 'materialized')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
