"""Spreadsheet exports to contract tables: cells, headers, validation and loads.

An export is one delivery of one spreadsheet tab: a column-major grid of text.
Row 0 of a column holds an attribute name or a year, row 1 a month, rows 2-3
notes, and data starts at row 4. The columns named ``Resumido``, ``Status``,
``Data`` and ``Escritório`` give one contract per row of ``Resumido``; every
column from the fifth on is a month of quantities.

Headers, validation and the layout of an export need only two cells and a length
of each column, so grids are not shuffled for them. Loads then read the grids of
the exports they take.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.parsing import (bad_entry_date, header_month, header_period, header_year,
                                         parse_entry_date, parse_int_text, parse_quantity, status_code)
from cohortkit.functions.text import has_four_digits, is_blank
from cohortkit.operators.keys import dense_offsets, next_key
from cohortkit.operators.windows import forward_fill
from cohortkit.sources.sheets import read_sheet_grids
from cohortkit.sources.storage import complete_folders, lasting_folder, read_if_exists, run_folder, write_table
from cohortkit.sources.tables import SCHEMAS, Tables

EXPORT_KEYS = ["sheet_id", "exported_at"]
#: Attribute column names, matched exactly.
RESUMIDO, STATUS, DATA, ESCRITORIO = "Resumido", "Status", "Data", "Escritório"
ATTRIBUTES = (RESUMIDO, STATUS, DATA, ESCRITORIO)
#: First data row, and first month column (0-based).
FIRST_DATA_ROW = 4
FIRST_MONTH_COLUMN = 4
#: Month cells that one task of a load turns into rows, on average.
PARTITION_CELLS = 1 << 18

PROBLEMS = ("missing_column", "missing_header", "duplicate_header", "short_column", "bad_year", "bad_month",
            "bad_date")

CONTRACT_COLUMNS = ("sheet_id", "exported_at", "row_idx", "contract_id", "short_name", "status", "entry_at",
                    "office")
MONTH_COLUMNS = ("sheet_id", "exported_at", "row_idx", "col_idx", "contract_id", "contract_month_id", "period",
                 "quantity")

CONTRACT_SCHEMA = T.StructType([
    T.StructField("sheet_id", T.StringType()), T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("row_idx", T.IntegerType()), T.StructField("contract_id", T.LongType()),
    T.StructField("short_name", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("entry_at", T.TimestampNTZType()), T.StructField("office", T.StringType()),
])
MONTH_SCHEMA = T.StructType([
    T.StructField("sheet_id", T.StringType()), T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("row_idx", T.IntegerType()), T.StructField("col_idx", T.IntegerType()),
    T.StructField("contract_id", T.LongType()), T.StructField("contract_month_id", T.LongType()),
    T.StructField("period", T.DateType()), T.StructField("quantity", T.IntegerType()),
])
EXPORT_SCHEMA = T.StructType([
    T.StructField("sheet_id", T.StringType()), T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("problems", T.ArrayType(T.StringType())), T.StructField("n_records", T.LongType()),
    T.StructField("n_month_cells", T.LongType()), T.StructField("first_contract_id", T.LongType()),
    T.StructField("first_month_id", T.LongType()),
])


# Exports, cells and headers ------------------------------------------------


def distinct_exports(grids: DataFrame) -> DataFrame:
    """One row per export (sheet_id, exported_at); repeated deliveries are identical copies."""
    return grids.dropDuplicates(EXPORT_KEYS)


def sheet_cells(grids: DataFrame) -> DataFrame:
    """Long table of cells with positions; blank cells stay, absent cells have no row.

    A column with no cells gives one marker row with NULL row_idx and value; an
    export with no columns gives one with NULL col_idx as well.
    """
    cols = distinct_exports(grids).select(*EXPORT_KEYS, F.posexplode_outer("grid").alias("col_idx", "cells"))
    return cols.select(*EXPORT_KEYS, F.col("col_idx").cast("int").alias("col_idx"),
                       F.posexplode_outer("cells").alias("row_idx", "value")).select(
        *EXPORT_KEYS, "col_idx", F.col("row_idx").cast("int").alias("row_idx"), "value")


def skip_header_rows(cells: DataFrame, n: int = FIRST_DATA_ROW) -> DataFrame:
    """Cells of the long cell table from row ``n`` on (the data rows); marker rows drop."""
    return cells.where(F.col("row_idx") >= n)


def export_columns(grids: DataFrame) -> DataFrame:
    """One row per column of each export, with its resolved header and cell count.

    The header is '<year>/<row 1>' when row 0 is blank or holds four digits in
    a row, where the year is the latest such row-0 text in this or an earlier
    column ('' if none); otherwise it is row 0 itself. It is NULL when the
    column has no row 0, or needs row 1 and has none. An export with no columns
    keeps one row with NULL ``col_idx``. ``bad_date_at`` is the place of the first
    impossible date among the data cells of a date column, from 1.
    """
    cols = grids.select(*EXPORT_KEYS, F.posexplode_outer("grid").alias("col_idx", "cells"))
    n_cells = F.greatest(F.coalesce(F.size("cells"), F.lit(0)), F.lit(0)).cast("int")
    dates = F.slice("cells", FIRST_DATA_ROW + 1, n_cells)
    cols = cols.select(
        *EXPORT_KEYS, F.col("col_idx").cast("int").alias("col_idx"), n_cells.alias("n_cells"),
        F.get("cells", 0).alias("_row0"), F.get("cells", 1).alias("_row1"),
        F.when(F.get("cells", 0) == DATA, F.array_position(F.transform(dates, bad_entry_date), True)).alias("bad_date_at"))
    # By export at once, since the steps that follow need that too.
    cols = cols.repartition(*EXPORT_KEYS).dropDuplicates([*EXPORT_KEYS, "col_idx"])
    year_text = F.when(has_four_digits("_row0"), F.col("_row0"))
    cols = forward_fill(cols, year_text, EXPORT_KEYS, ["col_idx"], "_year")
    needs_row1 = is_blank("_row0") | has_four_digits("_row0")
    header = (F.when(F.col("n_cells") == 0, F.lit(None).cast("string"))
              .when(needs_row1, F.when(F.col("n_cells") >= 2,
                                       F.concat(F.coalesce(F.col("_year"), F.lit("")), F.lit("/"), F.col("_row1"))))
              .otherwise(F.col("_row0")))
    return cols.select(*EXPORT_KEYS, "col_idx", "n_cells", "bad_date_at", header.alias("header"))


def sheet_headers(grids: DataFrame) -> DataFrame:
    """The resolved header of every column of every distinct export."""
    cols = export_columns(grids).where(F.col("col_idx").isNotNull())
    return cols.select(*EXPORT_KEYS, "col_idx", "header",
                       (F.col("col_idx") >= FIRST_MONTH_COLUMN).alias("is_month"))


# Validation ------------------------------------------------------------------


def _data_cells(n_cells: Column) -> Column:
    return F.greatest(n_cells - FIRST_DATA_ROW, F.lit(0))


def export_layout(columns: DataFrame) -> DataFrame:
    """Per export: its columns, how many records and month cells it has, and its problems.

    ``problems`` lists every reason the load would stop on this export (empty
    when it loads); the checks are those of ``PROBLEMS``. ``columns`` has the header
    of each column and the number of month cells in the columns before it.
    """
    part = Window.partitionBy(*EXPORT_KEYS)
    header = F.col("header")
    n_data = _data_cells(F.col("n_cells"))
    cols = columns.withColumn("n_records", F.coalesce(F.max(F.when(header == RESUMIDO, n_data)).over(part),
                                                      F.lit(0)))
    is_month = F.col("col_idx") >= FIRST_MONTH_COLUMN
    has_record_cell = is_month & (F.col("n_cells") > FIRST_DATA_ROW) & (F.col("n_records") > 0)
    month_cells = F.when(is_month, F.least(n_data, F.col("n_records"))).otherwise(0)
    earlier = part.orderBy("col_idx").rowsBetween(Window.unboundedPreceding, -1)
    cols = cols.withColumn("before", F.coalesce(F.sum(month_cells).over(earlier), F.lit(0)).cast("long"))
    agg = cols.groupBy(*EXPORT_KEYS).agg(
        F.max("n_records").alias("n_records"),
        F.sum(month_cells).cast("long").alias("n_month_cells"),
        *[(F.count_if(header == a) > 0).alias(f"_has{i}") for i, a in enumerate(ATTRIBUTES)],
        (F.count_if(F.col("col_idx").isNotNull() & header.isNull()) > 0).alias("missing_header"),
        (F.count(header) > F.count_distinct(header)).alias("duplicate_header"),
        (F.count_if(header.isin(STATUS, DATA, ESCRITORIO) & (n_data < F.col("n_records"))) > 0)
        .alias("short_column"),
        (F.count_if(has_record_cell & header_year(header).isNull()) > 0).alias("bad_year"),
        (F.count_if(has_record_cell & header_month(header).isNull()) > 0).alias("bad_month"),
        (F.count_if((header == DATA) & F.col("bad_date_at").between(1, F.col("n_records"))) > 0).alias("bad_date"),
        F.array_sort(F.collect_list(F.struct("col_idx", "header", "before"))).alias("columns"),
    )
    missing_column = ~(F.col("_has0") & F.col("_has1") & F.col("_has2") & F.col("_has3"))
    flags = {"missing_column": missing_column, **{p: F.col(p) for p in PROBLEMS[1:]}}
    problems = F.filter(F.array(*[F.when(flags[p], F.lit(p)) for p in PROBLEMS]), lambda x: x.isNotNull())
    return agg.select(
        *EXPORT_KEYS, "n_records", "n_month_cells",
        problems.alias("problems"), "columns")


def sheet_problems(grids: DataFrame) -> DataFrame:
    """One row per (export, problem) on which the load would stop."""
    layout = export_layout(export_columns(grids))
    return layout.select(*EXPORT_KEYS, F.explode("problems").alias("problem"))


# Records and month cells ---------------------------------------------------------


class SheetLoad:
    """The rows one set of exports loads: its contract records and their month cells.

    ``layout`` has one short row per export. Grids stay where they are read:
    each is cut into records and month cells there, and only these meet the layout.
    They are dealt out by export before copies are told apart. Otherwise, a task would
    hold all cells of the files it reads, and short files can have very many.
    """

    def __init__(self, grids: DataFrame):
        self.grids = grids
        self.partitions: list[int] = []
        self.layout = export_layout(export_columns(grids))

    def valid(self) -> DataFrame:
        return self.layout.where(F.size("problems") == 0)

    def deal_out(self, layout: DataFrame) -> None:
        """Use as many tasks as the month cells of ``layout``, which should be a written table, call for."""
        self.partitions = [1 + (layout.agg(F.sum("n_month_cells")).first()[0] or 0) // PARTITION_CELLS]

    def _of(self, layout: DataFrame | None, rows: DataFrame) -> DataFrame:
        """``rows`` of the exports in ``layout`` (valid ones by default), each with what the layout says."""
        layout = self.valid() if layout is None else layout
        return rows.repartition(*self.partitions, *EXPORT_KEYS).join(layout.select(*EXPORT_KEYS, "n_records", "columns"), EXPORT_KEYS)

    def records(self, layout: DataFrame | None = None) -> DataFrame:
        """One row per record of the exports in ``layout`` (valid ones by default).

        The data cells of the four attribute columns are zipped position by
        position and exploded. ``status_text`` keeps the raw text.
        """
        named = self.grids.select(*EXPORT_KEYS, "grid", F.transform("grid", lambda c: F.get(c, F.lit(0))).alias("names"))

        def column(name: str) -> Column:
            cells = F.get("grid", F.array_position("names", F.lit(name)).cast("int") - 1)
            return F.slice(cells, F.lit(FIRST_DATA_ROW + 1), F.greatest(F.size(cells), F.lit(0)))

        zipped = F.arrays_zip(column(RESUMIDO).alias("short_name"), column(STATUS).alias("status_text"),
                              column(DATA).alias("entry_text"), column(ESCRITORIO).alias("office"))
        rec = self._of(layout, named.select(*EXPORT_KEYS, F.posexplode(zipped).alias("_i", "r"))).where("_i < n_records")
        # Repeated deliveries are copies, and so are their rows.
        return rec.select(*EXPORT_KEYS, (F.col("_i") + FIRST_DATA_ROW).cast("int").alias("row_idx"),
                          "r.short_name", "r.status_text", "r.entry_text", "r.office").distinct()

    def month_cells(self, layout: DataFrame | None = None) -> DataFrame:
        """One row per record and month column with a cell at the record's row.

        Also returns ``month_offset``: the position of the cell among the
        export's month cells, column by column, used to number month rows.
        """
        cols = self.grids.select(*EXPORT_KEYS, F.posexplode("grid").alias("col_idx", "cells")).where(F.col("col_idx") >= FIRST_MONTH_COLUMN)
        cells = cols.select(*EXPORT_KEYS, "col_idx", F.posexplode(F.slice("cells", F.lit(FIRST_DATA_ROW + 1), F.size("cells"))).alias("_i", "value"))
        held = self._of(layout, cells).where("_i < n_records").withColumn("c", F.get("columns", F.col("col_idx")))
        return held.select(
            *EXPORT_KEYS, (F.col("_i") + FIRST_DATA_ROW).cast("int").alias("row_idx"), F.col("col_idx").cast("int").alias("col_idx"),
            "c.header", "value", (F.col("c.before") + F.col("_i")).alias("month_offset")).distinct()


def typed_records(records: DataFrame) -> DataFrame:
    """Contract fields from record cells: status code and entry date parsed."""
    entry = F.when(~is_blank("entry_text"), parse_entry_date("entry_text"))
    return records.select(*EXPORT_KEYS, "row_idx", "short_name", status_code("status_text").alias("status"),
                          entry.alias("entry_at"), "office", "status_text")


def with_contract_ids(records: DataFrame, offsets: DataFrame, base: int) -> DataFrame:
    """Number records densely: base + the export's record offset + position in the export."""
    j = records.join(offsets, EXPORT_KEYS, "inner")
    cid = F.lit(base).cast("long") + F.col("n_records_offset") + (F.col("row_idx") - FIRST_DATA_ROW)
    return j.withColumn("contract_id", cid)


def load_rows(load: SheetLoad, layout: DataFrame, contract_base: int, month_base: int,
              offsets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Contract and month rows of the exports in ``layout``, with fresh dense ids.

    ``offsets`` (from ``dense_offsets`` over ``layout``) may be passed in, so
    that a caller writing both tables computes them once.
    """
    if offsets is None:
        offsets = dense_offsets(layout, EXPORT_KEYS, ["n_records", "n_month_cells"])
    contracts = with_contract_ids(typed_records(load.records(layout)), offsets, contract_base)
    months = load.month_cells(layout).join(offsets, EXPORT_KEYS, "inner")
    months = months.select(
        *EXPORT_KEYS, "row_idx", "col_idx",
        (F.lit(contract_base).cast("long") + F.col("n_records_offset") + (F.col("row_idx") - FIRST_DATA_ROW))
        .alias("contract_id"),
        (F.lit(month_base).cast("long") + F.col("n_month_cells_offset") + F.col("month_offset"))
        .alias("contract_month_id"),
        header_period("header").alias("period"),
        parse_quantity("value").alias("quantity"))
    return contracts.select(*CONTRACT_COLUMNS), months.select(*MONTH_COLUMNS)


# Appending loads ------------------------------------------------------------------


class ContractStore:
    """A lasting folder of sheet loads: contracts, contract months, and one row per export.

    Every load writes folders of its own, the one with its exports last. A load
    that stopped before that is never read, and the next load takes its exports
    again. One load may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        paths = [f"{self.path}/{table}/{load}" for load in self.loads()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def exports(self) -> DataFrame:
        """Every export seen: its problems, and the first ids and numbers of its rows if it had none."""
        return self._read("exports", EXPORT_SCHEMA)

    def contracts(self) -> DataFrame:
        return self._read("contracts", CONTRACT_SCHEMA)

    def months(self) -> DataFrame:
        return self._read("contract_months", MONTH_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Exports that could not be loaded, with their problems."""
        return self.exports().where(F.size("problems") > 0).select(*EXPORT_KEYS, "problems")

    def unreadable_files(self) -> DataFrame:
        """Raw files that were no exports, with their path and content."""
        return read_if_exists(self.spark, f"{self.path}/unreadable_files", "path string, content string")

    def loads(self) -> list[str]:
        """The names of all complete loads."""
        return complete_folders(self.spark, f"{self.path}/exports")

    def add(self, contracts: DataFrame, months: DataFrame, exports: DataFrame, name: str | None = None) -> None:
        """Write one load. It counts once its exports are written; until then it may be written anew by its name."""
        name = name or uuid.uuid4().hex
        for table, rows in (("contracts", contracts), ("contract_months", months), ("exports", exports)):
            rows.write.mode("overwrite").parquet(f"{self.path}/{table}/{name}")


def numbered_load(load: SheetLoad, new: DataFrame, base: int, month_base: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What ``ContractStore.add`` takes: contracts and months of the valid exports in ``new``, and a row for every export.

    ``new`` is part of the load's layout. Ids start at ``base`` and ``month_base``.
    """
    valid = new.where(F.size("problems") == 0)
    load.deal_out(valid)
    offsets = write_table(dense_offsets(valid, EXPORT_KEYS, ["n_records", "n_month_cells"]), run_folder(new.sparkSession, "new_offsets"))
    exports = new.join(offsets, EXPORT_KEYS, "left").select(
        *EXPORT_KEYS, "problems", F.col("n_records").cast("long").alias("n_records"), "n_month_cells",
        (F.col("n_records_offset") + base).alias("first_contract_id"),
        (F.col("n_month_cells_offset") + month_base).alias("first_month_id"))
    return *load_rows(load, valid, base, month_base, offsets), exports


def append_sheet_loads(grids: DataFrame, existing_contracts: DataFrame, existing_months: DataFrame,
                       store: ContractStore) -> tuple[DataFrame, DataFrame]:
    """Validate exports and append the contracts and months of those without a problem.

    Every export is validated before any row is written; an export with a
    problem only reaches the quarantine list. Exports that the store has seen
    are skipped. New ids continue after the largest in the store and in the
    existing tables. Returns the store's contracts and months.
    """
    spark = grids.sparkSession
    load = SheetLoad(grids)
    seen = store.exports()
    new = write_table(load.layout.join(seen.select(*EXPORT_KEYS), EXPORT_KEYS, "left_anti"), run_folder(spark, "new_exports"))
    if not new.isEmpty():
        base, month_base = seen.agg(F.max(F.col("first_contract_id") + F.col("n_records")),
                                    F.max(F.col("first_month_id") + F.col("n_month_cells"))).first()
        base = max(base or 0, next_key((existing_contracts, "contract_id")))
        month_base = max(month_base or 0, next_key((existing_months, "contract_month_id")))
        store.add(*numbered_load(load, new, base, month_base))
    return store.contracts(), store.months()


def load_by_year(grids: DataFrame, store: ContractStore) -> DataFrame:
    """Load exports year by year, oldest first, and return what the store then holds of each valid one.

    ``contracts`` and ``contract_months`` count its rows, and ``quantity`` is their
    sum. Exports without records have zeros.
    """
    spark = grids.sparkSession
    existing = [spark.createDataFrame([], SCHEMAS[t]) for t in ("contracts", "contract_months")]
    years = grids.select(F.year("exported_at").alias("year")).distinct().orderBy("year").collect()
    for (year,) in years:
        append_sheet_loads(grids.where(F.year("exported_at") == year), *existing, store)
    return held_exports(store)


def held_exports(store: ContractStore) -> DataFrame:
    """What ``store`` holds of each valid export: ``contracts``, ``contract_months`` and their summed ``quantity``."""
    contracts = store.contracts().groupBy(*EXPORT_KEYS).agg(F.count("*").alias("contracts"))
    months = store.months().groupBy(*EXPORT_KEYS).agg(F.count("*").alias("contract_months"),
                                                      F.sum("quantity").alias("quantity"))
    held = store.exports().where(F.size("problems") == 0).select(*EXPORT_KEYS)
    return held.join(contracts, EXPORT_KEYS, "left").join(months, EXPORT_KEYS, "left").fillna(0)


def load_grid_files(files: DataFrame, store: ContractStore) -> DataFrame:
    """Load raw grid files (see ``scan_grid_files``) into ``store``, and say what became of each.

    Unreadable files go to the store's ``unreadable_files`` with their path and
    content; exports with a problem go to its quarantine. Neither stops the load of others. ``outcome`` is
    'unreadable', 'rejected' or 'loaded', and the counts are 0 unless loaded. Files are parsed once.
    """
    spark = files.sparkSession
    files = write_table(files, run_folder(spark, "grid_files"))
    broken = files.where("unreadable is not null").select("path", F.col("unreadable").alias("content"))
    broken.join(store.unreadable_files(), ["path", "content"], "left_anti").write.mode("append").parquet(f"{store.path}/unreadable_files")
    readable = files.where("unreadable is null").select(*SCHEMAS["sheet_grids"].names)
    existing = [spark.createDataFrame([], SCHEMAS[t]) for t in ("contracts", "contract_months")]
    append_sheet_loads(readable, *existing, store)
    report = files.select(*EXPORT_KEYS, F.col("unreadable").isNotNull().alias("broken")).join(held_exports(store), EXPORT_KEYS, "left")
    outcome = F.when(F.col("broken"), "unreadable").when(F.col("contracts").isNull(), "rejected").otherwise("loaded")
    counts = ("contracts", "contract_months", "quantity")
    return report.select(*EXPORT_KEYS, outcome.alias("outcome"), *[
        F.when(outcome == "loaded", F.col(c)).otherwise(0).cast("long").alias(c) for c in counts])


# Upserts by sheet ------------------------------------------------------------------


def newest_valid_exports(layout: DataFrame) -> DataFrame:
    """The latest valid export of each sheet (with its layout)."""
    valid = layout.where(F.size("problems") == 0)
    newest = valid.groupBy("sheet_id").agg(F.max("exported_at").alias("exported_at"))
    return valid.join(newest, EXPORT_KEYS, "left_semi")


# Profiles of loads --------------------------------------------------------------


def status_text_profile(grids: DataFrame) -> DataFrame:
    """Records per exact status text of valid exports, with the code it maps to."""
    recs = SheetLoad(grids).records()
    return recs.groupBy(F.col("status_text")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(*EXPORT_KEYS).alias("exports"),
    ).select("status_text", status_code("status_text").alias("status"), "records", "exports")


def quantity_parse_failures(grids: DataFrame) -> DataFrame:
    """Per valid export: month cells, and those whose quantity became 0 silently."""
    load = SheetLoad(grids)
    valid = load.valid().select(*EXPORT_KEYS)
    cells = load.month_cells()
    blank = is_blank("value")
    per = cells.groupBy(*EXPORT_KEYS).agg(
        F.count(F.lit(1)).alias("month_cells"),
        F.count_if(blank).alias("blank_cells"),
        F.count_if(~blank & parse_int_text("value").isNull()).alias("invalid_cells"),
        F.count_if(parse_quantity("value") == 0).alias("zero_cells"))
    out = valid.join(per, EXPORT_KEYS, "left")
    return out.select(*EXPORT_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                      ("month_cells", "blank_cells", "invalid_cells", "zero_cells")])


def sheet_export_versions(grids: DataFrame) -> DataFrame:
    """Per spreadsheet: deliveries, exports, valid exports and their times."""
    deliveries = grids.select(*EXPORT_KEYS).groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("exported_at").alias("exports"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"))
    valid = SheetLoad(grids).valid().groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("valid_exports"), F.max("exported_at").alias("latest_valid_at"))
    out = deliveries.join(valid, "sheet_id", "left")
    return out.select("sheet_id", "deliveries", "exports",
                      F.coalesce(F.col("valid_exports"), F.lit(0)).cast("long").alias("valid_exports"),
                      "first_exported_at", "last_exported_at", "latest_valid_at")


def sheet_export_changes(grids: DataFrame) -> DataFrame:
    """What changed between successive valid exports of each spreadsheet.

    Records are matched by name and entry date, repeats in row order, and those
    left over by grid row. So a row that moved is no change. There is one row per change:
    ``change`` is 'added' or 'removed' for a record or a month cell, or the name
    of the field whose value changed ('short_name', 'status', 'entry_at',
    'office', 'quantity'), with the old and new value as text. ``period`` is set
    for month changes. ``row_idx`` and ``previous_row_idx`` are the record's places.
    """
    load = SheetLoad(grids)
    fields = ("short_name", "status", "entry_at", "office")
    cells = load.month_cells().select(*EXPORT_KEYS, "row_idx", header_period("header").alias("period"),
                                      parse_quantity("value").cast("long").alias("quantity"))
    months = cells.groupBy(*EXPORT_KEYS, "row_idx", "period").agg(F.sum("quantity").alias("quantity")).groupBy(
        *EXPORT_KEYS, "row_idx").agg(F.map_from_entries(F.collect_list(F.struct("period", "quantity"))).alias("months"))
    same = Window.partitionBy(*EXPORT_KEYS, "who").orderBy("row_idx")
    records = write_table(
        typed_records(load.records()).join(months, [*EXPORT_KEYS, "row_idx"], "left")
        .withColumn("who", F.struct("short_name", "entry_at")).withColumn("copy", F.row_number().over(same))
        .select(*EXPORT_KEYS, "who", "copy",
                F.struct("row_idx", *[F.col(f).cast("string").alias(f) for f in fields], "months").alias("record")),
        run_folder(grids.sparkSession, "export_records"))

    order = Window.partitionBy("sheet_id").orderBy("exported_at")
    pairs = load.valid().select(*EXPORT_KEYS, F.lag("exported_at").over(order).alias("previous_at")).where(
        "previous_at is not null")
    new = records.join(pairs, EXPORT_KEYS).withColumnRenamed("record", "new")
    old = records.withColumnsRenamed({"exported_at": "previous_at", "record": "old"}).join(pairs, ["sheet_id", "previous_at"])
    pair = ["sheet_id", "exported_at", "previous_at"]
    both = new.join(old, [*pair, "who", "copy"], "full_outer").groupBy(
        *pair, (F.col("new").isNotNull() & F.col("old").isNotNull()).alias("matched"),
        F.coalesce("new.row_idx", "old.row_idx").alias("place")).agg(
        F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))

    def change(kind: Column, old_value: Column, new_value: Column, period: Column) -> Column:
        return F.struct(period.alias("period"), kind.alias("change"), old_value.cast("string").alias("old_value"),
                        new_value.cast("string").alias("new_value"))

    def kind(before: Column, after: Column, name: str) -> Column:
        return F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise(name)

    no_period = F.lit(None).cast("date")
    name = [F.col("old.short_name"), F.col("new.short_name")]
    one_sided = F.col("old").isNull() | F.col("new").isNull()
    whole = F.when(one_sided, F.array(change(kind(F.col("old"), F.col("new"), ""), *name, no_period)))
    values = F.array(*[F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")),
                              change(F.lit(f), F.col(f"old.{f}"), F.col(f"new.{f}"), no_period)) for f in fields])
    none = F.create_map().cast("map<date,bigint>")
    before, after = (F.coalesce(f"{side}.months", none) for side in ("old", "new"))
    quantities = F.transform(F.array_union(F.map_keys(before), F.map_keys(after)), lambda p: F.when(
        ~before[p].eqNullSafe(after[p]), change(kind(before[p], after[p], "quantity"), before[p], after[p], p)))
    changes = F.array_compact(F.concat(F.coalesce(whole, values), quantities))
    return both.select(*pair, F.col("new.row_idx").alias("row_idx"), F.col("old.row_idx").alias("previous_row_idx"),
                       F.coalesce(*reversed(name)).alias("short_name"), F.explode(changes).alias("c")).select(
        *pair, "row_idx", "previous_row_idx", "short_name", "c.*")


# Jobs ----------------------------------------------------------------------------


def sheet_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Read exports with their schema and write the long cell table to a new folder."""
    cells = sheet_cells(read_sheet_grids(spark, root))
    return write_table(cells, f"{run_folder(spark, 'sheet_cells')}/cells")


def sheet_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return sheet_headers(read_sheet_grids(spark, root))


def sheet_problems_job(spark: SparkSession, root: str) -> DataFrame:
    """List load-stopping problems per export and write them as a quarantine table."""
    problems = sheet_problems(read_sheet_grids(spark, root))
    return write_table(problems, f"{run_folder(spark, 'sheet_problems')}/quarantine")


def _append_job(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    store = ContractStore(spark, lasting_folder(spark, "sheet_loads"))
    return append_sheet_loads(read_sheet_grids(spark, root), t.contracts, t.contract_months, store)


def ingest_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every valid export into a new contract store; return the appended contracts."""
    contracts, _ = _append_job(spark, root)
    return contracts.select(*CONTRACT_COLUMNS)


def ingest_sheet_months_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every valid export into a new contract store; return the appended month rows."""
    _, months = _append_job(spark, root)
    return months.select(*MONTH_COLUMNS)


def contract_store_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the exports year by year, and report what the store holds of each."""
    return load_by_year(read_sheet_grids(spark, root), ContractStore(spark, lasting_folder(spark, "yearly_sheet_loads")))


def status_text_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return status_text_profile(read_sheet_grids(spark, root))


def quantity_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return quantity_parse_failures(read_sheet_grids(spark, root))


def sheet_export_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return sheet_export_versions(read_sheet_grids(spark, root))


def sheet_export_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return sheet_export_changes(read_sheet_grids(spark, root))


# Reference SQL (DuckDB) ----------------------------------------------------------

_EXPORT_COLUMNS_SQL = """
    e AS (SELECT DISTINCT ON (sheet_id, exported_at) sheet_id, exported_at, grid FROM sheet_grids),
    cols AS (SELECT e.sheet_id, e.exported_at, CAST(i - 1 AS INTEGER) AS col_idx, e.grid[i] AS cells
             FROM e, LATERAL (SELECT unnest(range(1, len(e.grid) + 1)) AS i))
"""

SHEET_CELLS_SQL = f"""
WITH {_EXPORT_COLUMNS_SQL}
SELECT c.sheet_id, c.exported_at, c.col_idx, CAST(j - 1 AS INTEGER) AS row_idx, c.cells[j] AS value
FROM cols c, LATERAL (SELECT unnest(range(1, len(c.cells) + 1)) AS j)
UNION ALL SELECT sheet_id, exported_at, col_idx, NULL, NULL FROM cols WHERE len(cells) = 0
UNION ALL SELECT sheet_id, exported_at, NULL, NULL, NULL FROM e WHERE len(grid) = 0
"""

SHEET_HEADERS_SQL = f"""
WITH {_EXPORT_COLUMNS_SQL},
h AS (SELECT *, len(cells) AS n, cells[1] AS r0, cells[2] AS r1,
             last_value(CASE WHEN regexp_matches(cells[1], '[0-9]{{4}}') THEN cells[1] END IGNORE NULLS)
                 OVER (PARTITION BY sheet_id, exported_at ORDER BY col_idx
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yr
      FROM cols)
SELECT sheet_id, exported_at, col_idx,
       CASE WHEN n = 0 THEN NULL
            WHEN r0 IS NULL OR regexp_matches(r0, '^\\s*$') OR regexp_matches(r0, '[0-9]{{4}}')
                 THEN CASE WHEN n >= 2 THEN coalesce(yr, '') || '/' || r1 END
            ELSE r0 END AS header,
       col_idx >= 4 AS is_month
FROM h
"""

_DATE_FORMATS_SQL = ("['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%y', '%d/%m/%y %H:%M', "
                     "'%d/%m/%y %H:%M:%S', '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']")

_SHEET_RC_SQL = _EXPORT_COLUMNS_SQL + """,
h AS (SELECT *, len(cells) AS n, cells[1] AS r0, cells[2] AS r1,
             last_value(CASE WHEN regexp_matches(cells[1], '[0-9]{4}') THEN cells[1] END IGNORE NULLS)
                 OVER (PARTITION BY sheet_id, exported_at ORDER BY col_idx
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yr
      FROM cols),
hd AS (SELECT *, CASE WHEN n = 0 THEN NULL
                      WHEN r0 IS NULL OR regexp_matches(r0, '^\\s*$') OR regexp_matches(r0, '[0-9]{4}')
                           THEN CASE WHEN n >= 2 THEN coalesce(yr, '') || '/' || r1 END
                      ELSE r0 END AS header
       FROM h),
rc AS (SELECT *, coalesce(max(CASE WHEN header = 'Resumido' THEN greatest(n - 4, 0) END)
                              OVER (PARTITION BY sheet_id, exported_at), 0) AS n_records FROM hd)
"""

SHEET_PROBLEMS_SQL = f"""
WITH {_SHEET_RC_SQL},
flags AS (
    SELECT *,
           col_idx >= 4 AND n > 4 AND n_records > 0 AS has_record_cell,
           regexp_full_match(split_part(header, '/', 1), '[ \\t\\n\\x0b\\f\\r]*[+-]?[0-9]+[ \\t\\n\\x0b\\f\\r]*')
               AND TRY_CAST(regexp_extract(split_part(header, '/', 1), '[+-]?[0-9]+') AS INTEGER) IS NOT NULL
               AS year_ok,
           lower(split_part(header, '/', 2)) IN ('jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set',
                                                 'out', 'nov', 'dez') AS month_ok,
           header = 'Data' AND len(list_filter(cells[5:4 + n_records],
               lambda x: NOT (x IS NULL OR regexp_matches(x, '^\\s*$'))
                    AND NOT (regexp_full_match(x, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')
                             OR regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?'))
                    OR (NOT (x IS NULL OR regexp_matches(x, '^\\s*$'))
                        AND try_strptime(x, {_DATE_FORMATS_SQL}) IS NULL))) > 0 AS bad_date_col
    FROM rc),
per AS (
    SELECT sheet_id, exported_at,
           NOT (bool_or(header = 'Resumido') AND bool_or(header = 'Status') AND bool_or(header = 'Data')
                AND bool_or(header = 'Escritório')) IS NOT FALSE AS missing_column,
           coalesce(bool_or(col_idx IS NOT NULL AND header IS NULL), false) AS missing_header,
           count(header) > count(DISTINCT header) AS duplicate_header,
           coalesce(bool_or(header IN ('Status', 'Data', 'Escritório') AND greatest(n - 4, 0) < n_records), false)
               AS short_column,
           coalesce(bool_or(has_record_cell AND NOT year_ok), false) AS bad_year,
           coalesce(bool_or(has_record_cell AND NOT month_ok), false) AS bad_month,
           coalesce(bool_or(bad_date_col), false) AS bad_date
    FROM flags GROUP BY sheet_id, exported_at
    UNION ALL
    SELECT sheet_id, exported_at, true, false, false, false, false, false, false FROM e WHERE len(grid) = 0)
SELECT sheet_id, exported_at, p AS problem FROM per,
       LATERAL (SELECT unnest(['missing_column', 'missing_header', 'duplicate_header', 'short_column', 'bad_year',
                               'bad_month', 'bad_date']) AS p,
                       unnest([missing_column, missing_header, duplicate_header, short_column, bad_year, bad_month,
                               bad_date]) AS f)
WHERE f
"""

_VALID_EXPORT_SQL = """NOT EXISTS (SELECT 1 FROM pr WHERE pr.sheet_id = {t}.sheet_id
                                      AND pr.exported_at = {t}.exported_at)"""

SHEET_EXPORT_VERSIONS_SQL = f"""
WITH pr AS ({SHEET_PROBLEMS_SQL}),
d AS (SELECT sheet_id, count(*) AS deliveries, count(DISTINCT exported_at) AS exports,
             min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
      FROM sheet_grids GROUP BY sheet_id),
x AS (SELECT DISTINCT sheet_id, exported_at FROM sheet_grids),
v AS (SELECT sheet_id, count(*) AS valid_exports, max(exported_at) AS latest_valid_at
      FROM x WHERE {_VALID_EXPORT_SQL.format(t="x")} GROUP BY sheet_id)
SELECT d.sheet_id, CAST(d.deliveries AS BIGINT) AS deliveries, CAST(d.exports AS BIGINT) AS exports,
       CAST(coalesce(v.valid_exports, 0) AS BIGINT) AS valid_exports, d.first_exported_at, d.last_exported_at,
       v.latest_valid_at
FROM d LEFT JOIN v USING (sheet_id)
"""

STATUS_TEXT_PROFILE_SQL = f"""
WITH pr AS ({SHEET_PROBLEMS_SQL}), {_SHEET_RC_SQL},
st AS (SELECT sheet_id, exported_at, unnest(cells[5:4 + n_records]) AS t FROM rc
       WHERE header = 'Status' AND {_VALID_EXPORT_SQL.format(t="rc")})
SELECT t AS status_text,
       CAST(CASE WHEN upper(t) = 'CANCELADO' THEN 2 WHEN upper(t) IN ('DESISTENCIA', 'DESISTÊNCIA') THEN 3 ELSE 1 END
            AS INTEGER) AS status,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT sheet_id || '|' || CAST(exported_at AS VARCHAR)) AS BIGINT) AS exports
FROM st GROUP BY t
"""

_INT_SQL = "'[ \\t\\n\\x0b\\f\\r]*[+-]?[0-9]+[ \\t\\n\\x0b\\f\\r]*'"

QUANTITY_PARSE_FAILURES_SQL = f"""
WITH pr AS ({SHEET_PROBLEMS_SQL}), {_SHEET_RC_SQL},
valid AS (SELECT sheet_id, exported_at FROM e WHERE {_VALID_EXPORT_SQL.format(t="e")}),
mc AS (SELECT sheet_id, exported_at, unnest(cells[5:4 + least(n - 4, n_records)]) AS v FROM rc
       WHERE col_idx >= 4 AND n > 4 AND {_VALID_EXPORT_SQL.format(t="rc")}),
q AS (SELECT *, v IS NULL OR regexp_matches(v, '^\\s*$') AS blank,
             CASE WHEN regexp_full_match(v, {_INT_SQL})
                  THEN TRY_CAST(regexp_extract(v, '[+-]?[0-9]+') AS INTEGER) END AS parsed
      FROM mc),
per AS (SELECT sheet_id, exported_at, count(*) AS month_cells, count(*) FILTER (WHERE blank) AS blank_cells,
               count(*) FILTER (WHERE NOT blank AND parsed IS NULL) AS invalid_cells,
               count(*) FILTER (WHERE coalesce(parsed, 0) = 0) AS zero_cells
        FROM q GROUP BY sheet_id, exported_at)
SELECT valid.sheet_id, valid.exported_at,
       CAST(coalesce(per.month_cells, 0) AS BIGINT) AS month_cells, CAST(coalesce(per.blank_cells, 0) AS BIGINT) AS blank_cells,
       CAST(coalesce(per.invalid_cells, 0) AS BIGINT) AS invalid_cells, CAST(coalesce(per.zero_cells, 0) AS BIGINT) AS zero_cells
FROM valid LEFT JOIN per USING (sheet_id, exported_at)
"""

SHEET_COHORT_CELLS_SQL = f"""
WITH pr AS ({SHEET_PROBLEMS_SQL}), {_SHEET_RC_SQL},
valid AS (SELECT sheet_id, exported_at FROM e WHERE {_VALID_EXPORT_SQL.format(t="e")}),
newest AS (SELECT sheet_id, max(exported_at) AS exported_at FROM valid GROUP BY sheet_id),
lc AS (SELECT rc.* FROM rc JOIN newest USING (sheet_id, exported_at)),
attrs AS (SELECT sheet_id, exported_at, max(n_records) AS n_records,
                 first(cells) FILTER (WHERE header = 'Status') AS st,
                 first(cells) FILTER (WHERE header = 'Data') AS dt
          FROM lc GROUP BY sheet_id, exported_at),
recs AS (SELECT sheet_id, exported_at, i, st[i] AS status_text, dt[i] AS entry_text
         FROM attrs, LATERAL (SELECT unnest(range(5, 5 + n_records)) AS i)),
typed AS (SELECT *,
    CASE WHEN regexp_full_match(entry_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})( .*)?') THEN
              make_date(CASE WHEN length(regexp_extract(entry_text, '^[0-9]+/[0-9]+/([0-9]+)', 1)) = 2
                             THEN CASE WHEN CAST(regexp_extract(entry_text, '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER) < 30
                                       THEN 2000 ELSE 1900 END
                                  + CAST(regexp_extract(entry_text, '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER)
                             ELSE CAST(regexp_extract(entry_text, '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER) END,
                        CAST(regexp_extract(entry_text, '^[0-9]+/([0-9]+)/', 1) AS INTEGER), 1)
         WHEN regexp_full_match(entry_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( .*)?') THEN
              make_date(CAST(substr(entry_text, 1, 4) AS INTEGER), CAST(substr(entry_text, 6, 2) AS INTEGER), 1)
    END AS entry_month
    FROM recs),
active AS (SELECT * FROM typed
           WHERE upper(status_text) NOT IN ('CANCELADO', 'DESISTENCIA', 'DESISTÊNCIA') AND entry_month IS NOT NULL),
mc AS (SELECT lc.sheet_id, lc.exported_at, lc.header, j, lc.cells[j] AS v
       FROM lc, LATERAL (SELECT unnest(range(5, 5 + least(lc.n - 4, lc.n_records))) AS j)
       WHERE lc.col_idx >= 4 AND lc.n > 4),
mq AS (SELECT sheet_id, exported_at, j,
              make_date(CAST(trim(split_part(header, '/', 1)) AS INTEGER),
                        list_position(['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov',
                                       'dez'], lower(split_part(header, '/', 2))), 1) AS period,
              coalesce(CASE WHEN regexp_full_match(v, {_INT_SQL})
                            THEN TRY_CAST(regexp_extract(v, '[+-]?[0-9]+') AS INTEGER) END, 0) AS quantity
       FROM mc),
joined AS (SELECT a.entry_month AS cohort_d, m.period AS month_d, m.quantity
           FROM active a JOIN mq m ON a.sheet_id = m.sheet_id AND a.exported_at = m.exported_at AND a.i = m.j
           WHERE m.period >= a.entry_month)
SELECT strftime(cohort_d, '%Y/%m') AS cohort, strftime(month_d, '%Y/%m') AS month,
       CAST((year(month_d) - year(cohort_d)) * 12 + month(month_d) - month(cohort_d) AS INTEGER) AS age,
       CAST(count(*) AS BIGINT) AS row_count, CAST(sum(quantity) AS BIGINT) AS value
FROM joined GROUP BY cohort_d, month_d
"""
