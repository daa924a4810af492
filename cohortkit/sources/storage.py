"""Where jobs write: the cluster's shared checkpoint folder, and table writers.

Jobs that must persist a table (a report, a quarantine list, loaded contracts)
write under the folder named by the session's ``spark.checkpoint.dir``, which on
a cluster is shared storage every executor can reach. Each run takes a fresh
sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to remove a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private folder, since a machine-local folder is invisible to
    the executors of a real cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cohortkit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, job: str) -> str:
    """The folder in which ``job`` keeps its tables from run to run.

    It lies under the session's ``spark.cohortkit.store``. Where that is unset, every run takes a new folder.
    """
    store = spark.conf.get("spark.cohortkit.store", None)
    return f"{store.rstrip('/')}/{job}" if store else run_folder(spark, job)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a scan of what was written.

    The write's shuffle files go at once. Otherwise, those of all steps of a long job
    pile up on disk until the driver happens to collect its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode(mode).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created if absent)."""
    df.write.mode("append").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan the table at ``path``, or an empty frame of ``schema`` if none was written yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path`` that a write has finished."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return [f.getPath().getParent().getName() for f in found]
