"""The BI extract, the views described for the BI report, and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType

from carelens.functions import label_bool, strip_text
from carelens.operators.measures import rows, sum0


def bi_export(v: DataFrame) -> DataFrame:
    """The cleaned bookings as a flat, text-friendly extract.

    Driven by the schema: dates become ``yyyy-MM-dd`` text, booleans
    ``Yes``/``No``, every text column loses leading and trailing white space
    (tabs and Unicode spaces too, inner spaces kept), column names keep only
    letters, digits and underscores. NULL stays NULL everywhere.
    """
    cols = []
    for field in v.schema.fields:
        name = "".join(ch if (ch.isascii() and (ch.isalnum() or ch == "_")) else "_" for ch in field.name)
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, BooleanType):
            c = label_bool(c)
        elif isinstance(field.dataType, StringType):
            c = strip_text(c)
        cols.append(c.alias(name))
    return v.select(cols)


def bi_view_department_attendance(bi: DataFrame) -> DataFrame:
    """Bookings per (department, attended Yes/No) over the BI extract."""
    return (
        bi.where(F.col("department").isNotNull())
        .groupBy("department", "attended")
        .agg(rows().alias("appointments"))
        .orderBy("department", "attended")
    )


def bi_view_age_group_by_month(bi: DataFrame) -> DataFrame:
    """Bookings per (year, month, age group) over the BI extract."""
    return (
        bi.where(F.col("appointment_date").isNotNull())
        .groupBy("year", "month_num", "age_group")
        .agg(rows().alias("appointments"))
        .orderBy("year", "month_num", "age_group")
    )


def bi_view_monthly_revenue_running(bi: DataFrame) -> DataFrame:
    """Revenue per (year, month) with the running total in time order.

    The running window is over the aggregated months (a few dozen rows), so
    its single partition is harmless.
    """
    monthly = (
        bi.where(F.col("appointment_date").isNotNull())
        .groupBy("year", "month_num")
        .agg(sum0("revenue").alias("revenue"))
    )
    running = Window.orderBy("year", "month_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(running)).orderBy("year", "month_num")


def bi_view_payment_status(bi: DataFrame) -> DataFrame:
    """Bookings per (stripped) payment status over the BI extract."""
    return (
        bi.where(F.col("payment_status").isNotNull())
        .groupBy("payment_status")
        .agg(rows().alias("appointments"))
        .orderBy("payment_status")
    )


def dataset_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, 1-based position and the table's row count."""
    meta = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(i).alias("ordinal"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(meta), "row_count").select("column_name", "data_type", "ordinal", "row_count")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a stage's table, for a quick look."""
    return df.limit(n)
