"""Small helpers for the folders the incremental jobs keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions ``df`` has rows for; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_if_exists(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema_ddl is None:
            return None
        return spark.createDataFrame([], schema_ddl)
