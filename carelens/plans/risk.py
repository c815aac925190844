"""How likely patients are to miss the bookings that lie ahead.

A logistic regression is trained across the cluster on the bookings before a day,
and scores those from that day on. Everything it sees is known when a booking is
made: the booking itself, and how often the patient missed earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.plans.jobs import visits
from carelens.session import checkpointed

SCORE_FROM = "2024-10-01"

KNOWN_TEXTS = ["therapist_id", "department", "appointment_type", "patient_gender", "city", "referral_source", "age_group"]
KNOWN_NUMBERS = ["session_duration_mins", "session_fee", "wait_time_days", "patient_age"]
# Upper bounds of the steps that let a number matter in other ways than in proportion.
STEPS = {"wait_time_days": [0, 3, 7, 14, 21, 30], "session_fee": [300, 500, 800, 1200, 1500], "patient_age": [18, 25, 35, 45, 55, 65]}

# Stands for a missing id, and is none that a patient can have. Leaving such bookings out instead would
# make Spark read and shuffle the log a second time, as both sides of the join must need the same rows.
NO_PATIENT = "\0"
# Earlier bookings that a patient's own record must outweigh.
USUAL_WEIGHT = 5.0
# Effects are expected to be about a tenth of a standard unit; more of them show as bookings grow in number.
EXPECTED_EFFECT = 0.1
HASHED_FEATURES = 1 << 12


def earlier_attendance(bookings: DataFrame, known_until: Column) -> DataFrame:
    """Per patient and booking day: earlier bookings and how many of them were missed.

    Outcomes from ``known_until`` on don't count. Bookings are added up per day
    first, so an id that very many bookings share has no more rows to order than
    there are days. Bookings without a patient id stand under ``NO_PATIENT``.
    """
    known = F.col("appointment_date") < known_until
    days = bookings.groupBy("patient_id", "appointment_date").agg(
        F.count_if(known).alias("n"), F.count_if(known & ~F.col("attended")).alias("missed")
    )
    before = Window.partitionBy("patient_id").orderBy("appointment_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        F.coalesce("patient_id", F.lit(NO_PATIENT)).alias("_patient"), F.col("appointment_date").alias("_day"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.coalesce(F.sum("missed").over(before), F.lit(0)).alias("missed"),
    )


def _step(column: str) -> Column:
    """How many of the column's steps a value exceeds, as text; NULL stays NULL."""
    above = sum(((F.col(column) > bound).cast("int") for bound in STEPS[column]), F.lit(0))
    return above.cast("string").alias(f"{column}_step")


def with_record(bookings: DataFrame, known_until: Column) -> DataFrame:
    """Add the patient's ``earlier`` bookings and how many of them were ``missed``; 0 without a patient id."""
    record = earlier_attendance(bookings, known_until)
    joined = bookings.join(record, (F.col("patient_id") == F.col("_patient")) & (F.col("appointment_date") == F.col("_day")), "left")
    return joined.select(*bookings.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("earlier", "missed")])


def with_features(bookings: DataFrame, usual: float) -> DataFrame:
    """Add ``features`` to bookings with their patient's record: what is known about each when it is made.

    Texts are hashed, so a value never seen in training is just another one, and a
    missing value adds nothing.
    """
    earlier, missed = F.col("earlier"), F.col("missed")
    share = (missed + usual * USUAL_WEIGHT) / (earlier + USUAL_WEIGHT)
    made = {
        "record": F.ln(share / (1 - share)), "is_new": (earlier == 0).cast("string"), "weekday": F.dayofweek("appointment_date").cast("string"),
    }
    known = bookings.select(*bookings.columns, *[value.alias(name) for name, value in made.items()], *map(_step, STEPS))
    columns = [*KNOWN_TEXTS, *KNOWN_NUMBERS, *made, *[f"{c}_step" for c in STEPS]]
    return FeatureHasher(inputCols=columns, outputCol="features", numFeatures=HASHED_FEATURES).transform(known)


def score_no_shows(bookings: DataFrame, score_from: str | dt.date = SCORE_FROM) -> DataFrame:
    """Every cleaned booking from ``score_from`` on with the probability that it is missed.

    Without earlier bookings of both outcomes there is nothing to tell apart, and
    every booking gets the same probability.
    """
    start = F.lit(str(score_from)).cast("date")
    dated = bookings.where(F.col("appointment_date").isNotNull())
    known = dated.select("patient_id", "appointment_date", "attended", *KNOWN_TEXTS, *KNOWN_NUMBERS)
    bookings = checkpointed(with_record(known, start), "no_show_risk")
    past = F.col("appointment_date") < start
    n, missed = bookings.where(past).agg(F.count("*"), F.count_if(~F.col("attended"))).first()
    usual, least = (missed + 1) / (n + 2), 1 / (n + 2)
    ahead = ["patient_id", "appointment_date", "therapist_id", "appointment_type"]
    if missed in (0, n):
        return bookings.where(~past).select(*ahead, F.lit(usual).alias("no_show_probability"))
    known = with_features(bookings, usual)
    trainer = LogisticRegression(labelCol="missed", regParam=1 / (n * EXPECTED_EFFECT**2), maxIter=50)
    model = trainer.fit(known.where(past).select("features", (~F.col("attended")).cast("double").alias("missed")))
    chance = vector_to_array("probability")[1]
    # However sure the model is, it has seen no more than n bookings.
    return model.transform(known.where(~past)).select(*ahead, F.greatest(F.least(chance, F.lit(1 - least)), F.lit(least)).alias("no_show_probability"))


def no_show_risk(spark: SparkSession, data_dir: str, score_from: str | dt.date = SCORE_FROM, cleaned: str | None = None) -> DataFrame:
    """The risk of every recent booking of the log, learned from the earlier ones."""
    return score_no_shows(visits(spark, data_dir, cleaned), score_from)
