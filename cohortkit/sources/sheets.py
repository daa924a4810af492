"""Readers of spreadsheet exports: the delivered-exports table and raw JSON grid files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.tables import SCHEMAS, scan_table

#: A raw grid file as the spreadsheet API returns it, column-major.
GRID_FILE_SCHEMA = T.StructType([
    T.StructField("range", T.StringType()),
    T.StructField("majorDimension", T.StringType()),
    T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
])


def read_sheet_grids(spark: SparkSession, root: str, table: str = "sheet_grids") -> DataFrame:
    """A table of delivered exports, read with its explicit schema."""
    return scan_table(spark, root, table)


def scan_grid_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw grid files under ``path``, one export each, in the shape of the exports table.

    Folders tell which export a file holds: ``sheet_id=<id>/exported_at=<time>/<any name>``.
    A file that isn't one whole JSON object has no ``grid``, and ``unreadable`` holds its
    content. A file without ``values`` is an export with no columns. ``path`` is the
    file's own. Spark passes over files without any bytes.
    """
    schema = "value string, sheet_id string, exported_at timestamp_ntz"
    raw = spark.read.schema(schema).text(path, wholetext=True)
    # As a list, so that anything after the object shows as an error or as a second item.
    read = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(GRID_FILE_SCHEMA))
    items = raw.select("sheet_id", "exported_at", F.col("_metadata.file_path").alias("path"), "value", read.alias("items"))
    whole = (F.size("items") == 1) & F.get("items", F.lit(0)).isNotNull()
    files = items.select("*", F.when(whole, F.get("items", F.lit(0))).alias("file"))
    no_columns = F.array().cast(SCHEMAS["sheet_grids"]["grid"].dataType)
    return files.select(
        "sheet_id", "exported_at", F.coalesce("file.range", F.lit("")).alias("sheet_range"),
        F.coalesce("file.majorDimension", F.lit("COLUMNS")).alias("major_dimension"),
        F.when(F.col("file").isNotNull(), F.coalesce("file.values", no_columns)).alias("grid"),
        "path", F.when(F.col("file").isNull(), F.col("value")).alias("unreadable"))
