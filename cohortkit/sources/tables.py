"""Explicit schemas and typed scans of the contract and billing tables.

Every table is read with its declared schema instead of an inferred one, so a
scan never samples files, and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sheet_grids": _schema(
        ("sheet_id", _S, False),
        ("exported_at", _TS, False),
        ("sheet_range", _S, False),
        ("major_dimension", _S, False),
        ("grid", T.ArrayType(T.ArrayType(_S)), False),
    ),
    "contracts": _schema(
        ("contract_id", _L, False),
        ("short_name", _S, True),
        ("status", _I, False),
        ("entry_at", _TS, True),
        ("office", _S, True),
    ),
    "contract_months": _schema(
        ("contract_month_id", _L, False),
        ("contract_id", _L, False),
        ("period", _D, False),
        ("quantity", _I, False),
    ),
    "accountants": _schema(
        ("accountant_id", _S, False),
        ("name", _S, True),
        ("created_at", _TS, False),
        ("deleted_at", _TS, True),
    ),
    "accountant_billing": _schema(
        ("accountant_id", _S, False),
        ("billing_status", _I, True),
    ),
    "accountant_subscriptions": _schema(
        ("accountant_id", _S, False),
        ("gratuities", _I, True),
        ("deleted_at", _TS, True),
    ),
    "accountant_organizations": _schema(
        ("accountant_id", _S, False),
        ("organization_id", _S, False),
        ("subscription_type", _I, False),
        ("configuration", _S, True),
        ("deleted_at", _TS, True),
    ),
    "organizations": _schema(
        ("organization_id", _S, False),
        ("created_at", _TS, False),
        ("trial_end_at", _TS, True),
        ("subscription_start_at", _TS, True),
        ("subscription_end_at", _TS, True),
        ("deleted_at", _TS, True),
        ("docs_enabled", _B, True),
        ("docs_enabled_at", _TS, True),
    ),
    "subscriptions": _schema(
        ("subscription_id", _S, False),
        ("organization_id", _S, False),
        ("cancelled_at", _TS, True),
    ),
    "settings": _schema(
        ("reference_id", _S, False),
        ("setting_key", _S, False),
        ("setting_value", _S, True),
    ),
    "organization_history": _schema(
        ("organization_id", _S, False),
        ("replaced_at", _TS, False),
        ("subscription_start_at", _TS, True),
        ("subscription_end_at", _TS, True),
        ("docs_enabled", _B, True),
        ("docs_enabled_at", _TS, True),
    ),
    "setting_changes": _schema(
        ("change_id", _L, False),
        ("reference_id", _S, False),
        ("setting_key", _S, False),
        ("setting_value", _S, True),
        ("removed", _B, False),
        ("changed_at", _TS, False),
    ),
}

#: Further spreadsheets, which people keep editing, in the same form.
SCHEMAS["revised_sheets"] = SCHEMAS["sheet_grids"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy, typed access to the tables under one root folder.

    ``Tables(spark, root).contracts`` scans ``<root>/contracts.parquet`` with the
    declared schema. Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)
