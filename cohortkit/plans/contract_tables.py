"""Contract tables in a lasting folder: in buckets by contract, with deletions kept aside.

Contracts and their month rows lie in equally many buckets by contract id, so
jobs join them without a shuffle. A delete writes only the ids that go. Readers leave out
these contracts and their months, until a merge writes the tables without them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.parsing import WITHDRAWN
from cohortkit.sources.storage import complete_folders, read_if_exists, run_folder
from cohortkit.sources.tables import SCHEMAS, Tables


class ContractTables:
    """The tables in the folder ``path``. One job may write at a time.

    New tables get ``buckets`` buckets, or as many as the session has shuffle partitions. With fewer
    than those, Spark may shuffle both tables after all.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.new_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Month rows are written last, so a version counts once it has them.
        found = [tuple(map(int, name.split("-"))) for name in complete_folders(spark, f"{self.path}/contract_months")]
        self.version, self.buckets = max(found, default=(0, self.new_buckets))

    @property
    def name(self) -> str:
        return f"{self.version}-{self.buckets}"

    def write(self, contracts: DataFrame, months: DataFrame) -> None:
        """Put these rows in place of all earlier ones."""
        version, buckets = self.version + 1, self.new_buckets
        for table, rows in (("contracts", contracts), ("contract_months", months)):
            folder = f"{self.path}/{table}/{version}-{buckets}"
            (rows.select(*SCHEMAS[table].names).repartition(buckets, "contract_id").write.format("parquet").mode("overwrite")
             .bucketBy(buckets, "contract_id").sortBy("contract_id").option("path", folder).saveAsTable(self._registered(folder)))
        self.version, self.buckets = version, buckets

    def _registered(self, folder: str) -> str:
        return f"cohortkit_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"

    def _rows(self, table: str) -> DataFrame:
        """A table as written. Spark uses its buckets only if they are declared, which lasts for a session."""
        folder, schema = f"{self.path}/{table}/{self.name}", SCHEMAS[table]
        if not self.version:
            return self.spark.createDataFrame([], schema)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._registered(folder)} ({columns}) USING parquet CLUSTERED BY (contract_id) "
                       f"SORTED BY (contract_id) INTO {self.buckets} BUCKETS LOCATION '{folder}'")
        return self.spark.table(self._registered(folder))

    def deleted(self) -> DataFrame:
        """Ids deleted since the last merge; an id deleted twice occurs twice."""
        return read_if_exists(self.spark, f"{self.path}/deleted/{self.name}", "contract_id long")

    def read(self, table: str) -> DataFrame:
        rows = self._rows(table)
        if self.name not in complete_folders(self.spark, f"{self.path}/deleted"):
            return rows
        return rows.join(self.deleted(), "contract_id", "left_anti").select(*rows.columns)

    def contracts(self) -> DataFrame:
        return self.read("contracts")

    def months(self) -> DataFrame:
        return self.read("contract_months")

    def delete(self, ids: DataFrame) -> None:
        """Delete the contracts with these ``contract_id``s and their month rows. Only the ids are written."""
        ids.select(F.col("contract_id").cast("long")).distinct().write.mode("append").parquet(f"{self.path}/deleted/{self.name}")

    def merge(self) -> None:
        """Write the tables without what was deleted."""
        self.write(self.contracts(), self.months())


def cascade_delete_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete the withdrawn contracts with their months, merge, and return the month rows that are left."""
    given, tables = Tables(spark, root), ContractTables(spark, run_folder(spark, "contract_tables"))
    tables.write(given.contracts, given.contract_months)
    tables.delete(tables.contracts().where(F.col("status") == WITHDRAWN))
    tables.merge()
    return tables.months()
