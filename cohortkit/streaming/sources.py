"""Streaming scans of the tables: new files under a table's location become new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of table ``name`` as a stream, with its declared schema.

    A table stored as a folder streams every file added to the folder. A table
    stored as a single file streams that file from its parent folder. A
    micro-batch takes all new files, or at most ``files_per_batch``.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent or ".")
