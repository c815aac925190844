"""Forecast of daily bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTER = 91  # days; thirteen whole weeks, so every weekday counts alike
WEEKS = 52


def booking_forecast(visits: DataFrame, forecast_from: str = "2024-10-01", days: int = 91) -> DataFrame:
    """Expected bookings of each department on each of ``days`` days from ``forecast_from`` on.

    Learned from the 52 weeks before. The level is the mean day of the last
    quarter. A trend goes on only as far as all four quarters agree on it: by the least
    of the three changes between them, or none if they differ in direction, so that
    neither a single jump nor chance is carried on. Weekdays differ by
    their means, shrunk by the part of the differences that chance explains.
    A department whose bookings all lie further back is expected to have none.
    """
    start = F.lit(forecast_from).cast("date")
    daily = (
        visits.where(F.col("department").isNotNull() & (F.col("appointment_date") < start))
        .groupBy("department", "appointment_date").agg(F.count("*").alias("n"))
    )
    age = F.datediff(start, "appointment_date") - 1
    recent = F.when(age < 4 * QUARTER, F.col("n")).otherwise(0)

    def total(condition):
        return F.sum(F.when(condition, recent).otherwise(0))

    learned = daily.groupBy("department").agg(
        F.array(*(total(F.floor(age / QUARTER) == q) / QUARTER for q in range(4))).alias("quarter"),
        F.array(*(total(F.weekday("appointment_date") == d) / WEEKS for d in range(7))).alias("weekday"),
        F.sum(recent * recent).alias("squares"),
    )
    q, w = F.col("quarter"), F.col("weekday")
    changes = F.array(*(q[k] - q[k + 1] for k in range(3)))
    mean = sum(w[d] for d in range(7)) / 7
    between = sum((w[d] - F.col("mean")) * (w[d] - F.col("mean")) for d in range(7)) / 6
    within = (F.col("squares") - WEEKS * sum(w[d] * w[d] for d in range(7))) / (7 * WEEKS - 7)
    learned = learned.withColumns({"changes": changes, "mean": mean}).withColumns({
        "trend": F.greatest(F.array_min("changes"), F.lit(0.0)) + F.least(F.array_max("changes"), F.lit(0.0)),
        "telling": F.when(between > 0, F.greatest(1 - within / WEEKS / between, F.lit(0.0))).otherwise(0.0),
    })
    ahead = learned.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("day", F.date_add(start, F.col("ahead")))
    # From the middle of the last quarter to the day.
    quarters = (F.col("ahead") + (QUARTER + 1) / 2) / QUARTER
    expected = q[0] + F.col("trend") * quarters + F.col("telling") * (F.get(w, F.weekday("day")) - F.col("mean"))
    return ahead.select("department", "day", F.greatest(expected, F.lit(0.0)).alias("expected_bookings"))
