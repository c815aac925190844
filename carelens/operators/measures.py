"""Measures defined once and shared by analyses, reports and dashboards.

The same reports run over bookings and over stored totals of bookings (see
``plans.cube``), where a row stands for many. Inside :func:`over_totals` counts
and means are therefore made from the stored counts; sums are the same in both.

A booking count has two meanings in this domain: ``booked`` counts rows
with a patient id (the SQL analyses' ``COUNT(patient_id)``), ``rows``
counts every row. Both are kept, and each job names the one it uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# For each column with a mean, the stored number of its values.
VALUE_COUNTS = {"satisfaction_score": "score_count", "wait_time_days": "wait_count", "session_fee": "fee_count"}

_totals: ContextVar[bool] = ContextVar("totals", default=False)


@contextmanager
def over_totals() -> Iterator[None]:
    """Reports built inside read totals instead of single bookings."""
    token = _totals.set(True)
    try:
        yield
    finally:
        _totals.reset(token)


def rows() -> Column:
    return _counted("bookings") if _totals.get() else F.count(F.lit(1))


def booked() -> Column:
    return _counted("appointments") if _totals.get() else F.count("patient_id")


def attended() -> Column:
    return _counted("attended") if _totals.get() else F.count_if(F.col("attended"))


def _counted(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def mean(column: str) -> Column:
    """Mean of the non-null values; NULL without any."""
    if _totals.get():
        return F.try_divide(F.sum(column).cast("double"), F.sum(VALUE_COUNTS[column]))
    return F.avg(column)


def sum0(col) -> Column:
    """Sum that is 0 over no values (missing values skipped)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0))


def sum_if(pred: Column, col) -> Column:
    """Sum of ``col`` where ``pred`` holds; other rows add 0, missing values are skipped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(F.when(pred, c).otherwise(F.lit(0.0)))


def with_share(df: DataFrame, value: str, share: str = "share", total: str | None = None) -> DataFrame:
    """Add ``value`` over its column total; NULL when the total is 0.

    Only for already aggregated, small results: the total is a window over
    the whole (few-row) frame.
    """
    whole = Window.partitionBy()
    out = df.withColumn("_total", F.sum(value).over(whole))
    out = out.withColumn(share, F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double")))
    if total:
        return out.withColumnRenamed("_total", total)
    return out.drop("_total")


def top_key(key: str, measure: str, where: Column | None = None) -> Column:
    """Aggregate picking the ``key`` with the largest ``measure``; ties to the
    smallest key by code point; NULL keys and NULL measures never win."""
    cond = F.col(key).isNotNull() & F.col(measure).isNotNull()
    if where is not None:
        cond = cond & where
    return F.min_by(F.when(cond, F.col(key)), F.when(cond, F.struct(-F.col(measure), F.col(key))))


def top_value(key: str, measure: str, where: Column | None = None) -> Column:
    """The ``measure`` of the key :func:`top_key` picks."""
    cond = F.col(key).isNotNull() & F.col(measure).isNotNull()
    if where is not None:
        cond = cond & where
    return F.min_by(F.when(cond, F.col(measure)), F.when(cond, F.struct(-F.col(measure), F.col(key))))
