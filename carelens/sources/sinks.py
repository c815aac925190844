"""Writers. Every sink replaces what an earlier run left at its path."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.tables import CSV_FORMAT

ROWS_PER_CSV_FILE = 250_000

# Parts that a task writes side by side. Beyond these it sorts its rows by part, which a large task does on disk.
OPEN_PARTS = 200
_OPEN_PARTS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def parts_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Tables partitioned by a column are written inside without sorting them by it first."""
    before = spark.conf.get(_OPEN_PARTS_SETTING)
    spark.conf.set(_OPEN_PARTS_SETTING, OPEN_PARTS)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_PARTS_SETTING, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` (every partition, not only those
    ``df`` has rows for)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if not partition_by:
        writer.parquet(path)
        return
    with parts_side_by_side(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV folder of gzip files, each of at most ``ROWS_PER_CSV_FILE`` rows since one task
    reads a file. Strings are written as they are (no trimming, quotes doubled) and NULL stays an
    empty field, never a text placeholder."""
    options = {**CSV_FORMAT, "compression": "gzip", "maxRecordsPerFile": ROWS_PER_CSV_FILE}
    df.write.mode("overwrite").options(**options).csv(path)
