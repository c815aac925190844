"""Readers that apply the declared schemas.

Parquet is the storage format between stages; CSV is read for exports that
other tools produce. Each reader checks the input's columns against the
declared schema first (a footer read, no data scan) and fails naming what is
missing, then casts every column to its declared type so later stages never
see an inferred type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from carelens import schemas


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming every column of ``columns`` that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def _typed_column(name: str, dtype) -> Column:
    col = F.col(name).cast(dtype)
    if isinstance(dtype, DoubleType):
        # A NaN would spread through every mean; missing values are NULL.
        col = F.when(F.isnan(col), F.lit(None).cast(dtype)).otherwise(col)
    return col.alias(name)


def conform(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``: check names, cast types, drop extras."""
    require_columns(df, schema.fieldNames(), what)
    return df.select([_typed_column(f.name, f.dataType) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one clinic table ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)


def read_visits_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw booking log: the table in ``data_dir``, or the header CSV if that path ends in ``.csv``."""
    if data_dir.endswith(".csv"):
        return conform(read_csv_table(spark, data_dir, schemas.VISITS_RAW), schemas.VISITS_RAW, "visits_raw")
    return read_table(spark, data_dir, "visits_raw")


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five star tables keyed by name."""
    return {
        name: read_table(spark, data_dir, name)
        for name in ("patients", "clinicians", "appointments", "billing", "feedback")
    }


def truthy(col: Column) -> Column:
    """True for the spellings ``1``, ``yes`` and ``true`` in any case; NULL stays NULL."""
    text = F.lower(F.trim(col.cast("string")))
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(text.isin("1", "yes", "true"))


# Quotes inside a text are doubled, and a text in quotes may hold line breaks.
CSV_FORMAT = {
    "header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _from_text(name: str, dtype) -> Column:
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if isinstance(dtype, BooleanType):
        return truthy(text).alias(name)
    if isinstance(dtype, IntegerType):  # other tools write whole numbers as 35.0 where some are missing
        return text.try_cast("double").try_cast("int").alias(name)
    return text.try_cast(dtype).alias(name)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV files with a declared schema, their columns in any order.

    An empty field is missing, in quotes or not, and so is a value that its type
    can't hold. Text keeps its commas, quotes, line breaks and outer white space.
    Since only reading from the start tells whether a line break stands in quotes, one
    task reads each file: a large log should come in many files.
    """
    # The header alone: without a schema Spark would look for types, and a file's first line has the names.
    columns = spark.read.options(**CSV_FORMAT).csv(path).columns
    missing = [c for c in schema.fieldNames() if c not in columns]
    if missing:
        raise ValueError(f"{path} lacks required column(s): {', '.join(missing)}")
    as_text = StructType([StructField(c, StringType()) for c in columns])
    table = spark.read.options(**CSV_FORMAT).option("enforceSchema", False).schema(as_text).csv(path)
    return table.select([_from_text(f.name, f.dataType) for f in schema.fields])


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables to ``spark.sql`` under their names, e.g. the cleaned
    bookings as ``clinic_data`` and the star tables as themselves."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
