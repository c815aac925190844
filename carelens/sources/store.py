"""Tables that are replaced as a whole, without a moment in which they are gone.

A store is a folder. Every run writes new folders and then publishes a version: one
row in the store's log that names the folder of each table. Readers take the version
published last. A run that fails half-way leaves no row behind, so readers keep
the earlier tables; a reader that began before the switch finishes on the version it
started with. A version may keep tables of the one before, so a large table can be
stored in parts of which few change.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from carelens.sources.sinks import parts_side_by_side

_LOG = "number long, tables map<string,string>"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder in whatever storage holds it. Only for folders that the running job made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Version:
    """Tables of one run; others see them once :meth:`publish` was called."""

    def __init__(self, store: TableStore, number: int, tables: dict[str, str]):
        self.store, self.number, self.tables = store, number, tables
        self.folder = f"{number:06d}-{uuid.uuid4().hex}"

    def _add(self, table: str, folder: str) -> None:
        self.tables[table] = folder
        self.store.made.add(folder)

    def write(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write one table and return it as read back."""
        folder = f"{self.folder}/{table}"
        with parts_side_by_side(df.sparkSession) if partition_by else nullcontext():
            df.write.partitionBy(*partition_by).parquet(f"{self.store.path}/{folder}")
        self._add(table, folder)
        return self.store.spark.read.schema(df.schema).parquet(f"{self.store.path}/{folder}").select(df.columns)

    def write_parts(self, df: DataFrame, column: str, name: Callable[[object], str]) -> None:
        """Write one table for each value of ``column``, in a single job."""
        folder = f"{self.folder}/{uuid.uuid4().hex}"
        with parts_side_by_side(df.sparkSession):
            df.write.partitionBy(column).parquet(f"{self.store.path}/{folder}")
        written = self.store.spark.read.schema(df.schema).parquet(f"{self.store.path}/{folder}")
        for (value,) in written.select(column).distinct().collect():
            self._add(name(value), f"{folder}/{column}={value}")

    def read(self, tables: Iterable[str], schema: StructType) -> DataFrame:
        """The rows of some of this version's parts together, published or not. Parts may lie in unlike folders."""
        paths = [f"{self.store.path}/{self.tables[t]}" for t in tables if t in self.tables]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)

    def publish(self) -> None:
        log = self.store.spark.createDataFrame([(self.number, self.tables)], _LOG)
        log.coalesce(1).write.mode("append").parquet(self.store.log)


class TableStore:
    """A folder of tables with versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = f"{self.path}/_versions"
        self.made: set[str] = set()  # folders that this object wrote

    def _published(self, latest: int) -> list:
        """The versions published last, newest first."""
        try:
            return self.spark.read.schema(_LOG).parquet(self.log).orderBy(F.desc("number")).limit(latest).collect()
        except AnalysisException:  # nothing was published yet
            return []

    def latest(self) -> Version:
        """The version published last; one without tables if there is none."""
        for row in self._published(1):
            return Version(self, row.number, dict(row.tables))
        return Version(self, 0, {})

    def new_version(self, keep_tables: bool = False) -> Version:
        latest = self.latest()
        return Version(self, latest.number + 1, latest.tables if keep_tables else {})

    def replace(self, **tables: DataFrame) -> None:
        """Write tables and publish them together."""
        version = self.new_version()
        for name, df in tables.items():
            version.write(name, df)
        version.publish()

    def read(self, table: str) -> DataFrame:
        """A table of the version published last."""
        folder = self.latest().tables.get(table)
        if folder is None:
            raise ValueError(f"{self.path} has no published table {table}")
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def remove_replaced(self, keep: int = 2) -> None:
        """Delete tables that this object wrote and none of the last ``keep`` versions has.

        The version before the last stays for readers that still use it, and so do tables
        that earlier runs wrote.
        """
        needed = {folder for row in self._published(keep) for folder in row.tables.values()}
        for folder in self.made - needed:
            remove_folder(self.spark, f"{self.path}/{folder}")
        self.made &= needed
