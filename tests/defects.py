"""Plant the front desk's known defects into a clean booking table.

Checks that cleaning finds and repairs each defect class need dirty input
with known defects at any scale. Every decision here is drawn from a hash of
(seed, defect, row content), so the output does not depend on how the input
is partitioned and the planted counts can be recomputed exactly.

Defects, with the share of rows each hits by default: day-first date text
(5%), sign-flipped fee (3%), impossible age from {0, 2, 105, 110} (4%),
missing therapist name (3%), a score on an unattended booking (2% of the
unattended ones), and exact repeats (5%).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens import schemas
from carelens.sources.tables import require_columns

DEFAULT_RATES = {
    "day_first": 0.05,
    "negative_fee": 0.03,
    "bad_age": 0.04,
    "missing_name": 0.03,
    "unattended_score": 0.02,
    "repeat": 0.05,
}
# Impossible ages the export is known to carry.
BAD_AGES = [0, 2, 105, 110]

_RAW = schemas.VISITS_RAW.fieldNames()


def draw(seed: int, defect: str, key: Column) -> Column:
    """A uniform number in [0, 1) from the hash of (seed, defect, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(defect), key)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def row_key(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def inject_defects(clean: DataFrame, rates: dict | None = None, seed: int = 42) -> DataFrame:
    """The raw-log form of ``clean`` (16 booking columns, day as a date) with
    defects planted; adds a boolean column per defect naming what was planted
    (``_planted_<defect>``) so checks can count them."""
    require_columns(clean, _RAW, "bookings")
    r = {**DEFAULT_RATES, **(rates or {})}
    df = clean.select(_RAW)
    key = row_key(df)
    df = df.withColumn("_key", key)
    k = F.col("_key")

    planted = {
        "day_first": (draw(seed, "day_first", k) < r["day_first"]) & F.col("appointment_date").isNotNull(),
        "negative_fee": (draw(seed, "negative_fee", k) < r["negative_fee"]) & (F.col("session_fee") > 0),
        "bad_age": draw(seed, "bad_age", k) < r["bad_age"],
        "missing_name": (draw(seed, "missing_name", k) < r["missing_name"]) & F.col("therapist_name").isNotNull(),
        "unattended_score": (~F.col("attended")) & F.col("satisfaction_score").isNull()
        & (draw(seed, "unattended_score", k) < r["unattended_score"]),
    }
    flags = df.select("*", *[p.alias(f"_planted_{n}") for n, p in planted.items()])
    d = F.col("appointment_date")
    text = F.when(F.col("_planted_day_first"), F.date_format(d, "dd/MM/yyyy")).otherwise(F.date_format(d, "yyyy-MM-dd"))
    ages = F.array(*[F.lit(a) for a in BAD_AGES])
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("age_value"), k), F.lit(len(BAD_AGES))).cast("int")
    score = (F.pmod(F.xxhash64(F.lit(seed), F.lit("score_value"), k), F.lit(5)) + 1).cast("double")
    dirty = flags.select(
        *[
            {
                "appointment_date": text,
                "session_fee": F.when(F.col("_planted_negative_fee"), -F.col("session_fee")).otherwise(
                    F.col("session_fee")
                ),
                "patient_age": F.when(F.col("_planted_bad_age"), F.element_at(ages, pick + 1)).otherwise(
                    F.col("patient_age")
                ),
                "therapist_name": F.when(F.col("_planted_missing_name"), F.lit(None).cast("string")).otherwise(
                    F.col("therapist_name")
                ),
                "satisfaction_score": F.when(F.col("_planted_unattended_score"), score).otherwise(
                    F.col("satisfaction_score")
                ),
            }.get(c, F.col(c)).alias(c)
            for c in _RAW
        ],
        *[F.col(f"_planted_{n}") for n in planted],
        F.lit(False).alias("_planted_repeat"),
        "_key",
    )
    repeats = dirty.where(draw(seed, "repeat", F.col("_key")) < r["repeat"]).withColumn(
        "_planted_repeat", F.lit(True)
    )
    return dirty.unionByName(repeats).drop("_key")
