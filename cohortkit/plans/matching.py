"""Matching contracts loaded from sheets to contracts already in the contract table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.months import month_start
from cohortkit.functions.text import is_blank
from cohortkit.operators.keys import rank_within_groups
from cohortkit.plans.contract_tables import ContractTables
from cohortkit.plans.latest_sheets import latest_sheets
from cohortkit.plans.sheets import CONTRACT_COLUMNS
from cohortkit.sources.storage import checkpoint_root, run_folder, write_table
from cohortkit.sources.tables import SCHEMAS, Tables

# Accented letters and their plain forms, in matching order, for name comparison.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def name_key(c: Column) -> Column:
    """Comparable form of a client name: lower case, accents removed, spaces collapsed."""
    x = F.translate(F.lower(c), ACCENTED, PLAIN)
    x = F.trim(F.regexp_replace(x, r"(?U)\s+", " "))
    return F.when(F.length(x) > 0, x)


def office_key(c: Column) -> Column:
    return F.coalesce(name_key(c), F.lit(""))


#: Matching levels, strictest first: the key columns both sides must share.
LEVELS = (
    (1, ("_name", "_entry_day", "_office")),
    (2, ("_name", "_entry_day")),
    (3, ("_name", "_entry_month")),
)


def _keyed(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(
        "*", name_key(F.col("short_name")).alias("_name"),
        F.coalesce(F.to_date("entry_at").cast("string"), F.lit("")).alias("_entry_day"),
        F.coalesce(month_start("entry_at").cast("string"), F.lit("")).alias("_entry_month"), office_key(F.col("office")).alias("_office"),
    ).where(F.col("_name").isNotNull()).withColumnRenamed(id_col, "_id")


def _pair_one_to_one(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair rows sharing ``keys`` one to one: the i-th left row of a key with its i-th right row.

    Numbering within each key on both sides and joining on (key, number) never
    forms all pairs of a repeated key, however many rows share it, and the
    bucketed numbering splits a very common key over many tasks.
    """
    l_ = rank_within_groups(left, keys, "_id", name="_n")
    r_ = rank_within_groups(right, keys, "_id", name="_n")
    return l_.select(*keys, "_n", F.col("_id").alias("_sheet_id")).join(
        r_.select(*keys, "_n", F.col("_id").alias("_contract_id")), [*keys, "_n"], "inner").select(
        "_sheet_id", "_contract_id")


def match_contracts(sheet_contracts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Best match in ``contracts`` for each sheet contract, at the strictest level that pairs it.

    Level 1 needs the same name, entry day and office; level 2 name and entry
    day; level 3 name and entry month. Names compare without case, accents or
    extra spaces, and blank names never match. Contracts without an entry date match
    each other. Each contract is matched at
    most once. Returns every sheet contract with ``matched_contract_id`` and
    ``match_level`` (both NULL when unmatched).
    """
    checkpoint_root(contracts.sparkSession)
    left = _keyed(sheet_contracts.select("contract_id", "short_name", "entry_at", "office"), "contract_id")
    right = _keyed(contracts.select("contract_id", "short_name", "entry_at", "office"), "contract_id")
    matches = None
    for level, keys in LEVELS:
        pairs = _pair_one_to_one(left, right, keys).withColumn("match_level", F.lit(level))
        pairs = pairs.checkpoint()
        matches = pairs if matches is None else matches.unionByName(pairs)
        left = left.join(pairs.select(F.col("_sheet_id").alias("_id")), "_id", "left_anti")
        right = right.join(pairs.select(F.col("_contract_id").alias("_id")), "_id", "left_anti")
    out = sheet_contracts.join(matches.withColumnRenamed("_sheet_id", "contract_id"), "contract_id", "left")
    return out.select(*CONTRACT_COLUMNS, F.col("_contract_id").alias("matched_contract_id"),
                      F.col("match_level").cast("int").alias("match_level"))


def contract_identity_matching_job(spark: SparkSession, root: str) -> DataFrame:
    """Match the newest valid export of each sheet to the contract table under ``root``."""
    store = latest_sheets(spark, root, run_folder(spark, "contract_identity_matching"))
    return match_contracts(store.contracts(), Tables(spark, root).contracts)


def sync_contracts(sheet_contracts: DataFrame, sheet_months: DataFrame, contracts: DataFrame, months: DataFrame,
                   tables: ContractTables) -> DataFrame:
    """Bring contracts and their months up to date from sheets, and write both to ``tables``.

    A contract that a sheet contract matches takes its status and office, and its
    month rows in every period that it has. Sheet contracts without a match are added, unless their
    name is blank. All others stay. The ids of sheet rows must be new to the existing tables. Returns each contract
    with its ``origin`` ('updated', 'added' or 'kept'), its number of month rows and their summed quantity.
    """
    found = write_table(match_contracts(sheet_contracts, contracts), run_folder(contracts.sparkSession, "matched_contracts"))
    matched = found.where("matched_contract_id is not null")
    names = SCHEMAS["contracts"].names
    newer = matched.select(F.col("matched_contract_id").alias("contract_id"), F.struct("status", "office").alias("newer"))
    value = lambda c: F.when(F.col("newer").isNotNull(), F.col(f"newer.{c}")).otherwise(F.col(c)).alias(c)
    held = contracts.join(newer, "contract_id", "left").select(
        "contract_id", "short_name", value("status"), "entry_at", value("office"),
        F.when(F.col("newer").isNotNull(), "updated").otherwise("kept").alias("origin"))
    added = found.where(F.col("matched_contract_id").isNull() & ~is_blank("short_name"))
    current = held.unionByName(added.select(*names, F.lit("added").alias("origin")))

    target = matched.select("contract_id", F.col("matched_contract_id").alias("target")).unionByName(
        added.select("contract_id", F.col("contract_id").alias("target")))
    brought = sheet_months.join(target, "contract_id").select(
        "contract_month_id", F.col("target").alias("contract_id"), "period", "quantity")
    replaced = brought.select("contract_id", "period").distinct()
    tables.write(current, months.join(replaced, ["contract_id", "period"], "left_anti").select(*months.columns).unionByName(brought))
    totals = tables.months().groupBy("contract_id").agg(F.count("*").alias("contract_months"), F.sum("quantity").alias("quantity"))
    origins = current.select("contract_id", "origin")
    return tables.contracts().join(origins, "contract_id").join(totals, "contract_id", "left").select(
        *names, "origin", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("contract_months", "quantity")])


def sync_contracts_from_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """The contract tables after the newest revised sheets were taken over."""
    given = Tables(spark, root)
    store = latest_sheets(spark, root, run_folder(spark, "revised_sheets"), "revised_sheets")
    return sync_contracts(store.contracts(), store.months(), given.contracts, given.contract_months,
                          ContractTables(spark, run_folder(spark, "synced_contracts")))
