"""Release of appointment data for analysis outside the clinic, without revealing who the patients are."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import age_group
from carelens.operators.small import broadcast_if_small

# Traits that together could single somebody out, and how many patients must share a combination.
TRAITS = ["age_group", "Gender", "InsuranceType"]
LEAST_PATIENTS = 5

# Facts of the master table that say nothing about the person, day or place.
FACTS = ["Specialization", "SessionType", "Status", "Duration_Min", "Month", "PaymentStatus", "Revenue"]


def patient_codes(column: str, secret: bytes):
    """Keyed one-way codes (HMAC-SHA256) of an id column; NULL stays NULL.

    Without the secret a code can't be worked out from an id, not even by trying
    all ids. It travels inside the function: as part of an expression it would
    show in query plans and event logs.
    """

    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return code(F.col(column))


def deidentified_extract(master: DataFrame, secret: bytes | str | None = None, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """One row per row of ``master`` with a code for the patient and without names, places, ids or exact days.

    Where fewer than ``least_patients`` patients share an age group, gender and
    insurance, all three are NULL. The same secret gives the same codes in every run, so
    extracts can be linked; without one, codes are good for this run only.
    """
    if secret is None:
        secret = secrets.token_bytes(32)
    secret = secret.encode() if isinstance(secret, str) else secret
    band = F.when(F.col("Age").isNotNull(), age_group("Age"))
    people = master.select("PatientID", band.alias("age_group"), "Gender", "InsuranceType", *FACTS)
    # Few combinations exist, and those of few patients are told by their distinct patients alone.
    rare = people.select("PatientID", *TRAITS).distinct().groupBy(*TRAITS).agg(F.count("PatientID").alias("_patients"))
    rare = rare.where(F.col("_patients") < least_patients).select(*[F.col(t).alias(f"_{t}") for t in TRAITS], F.lit(True).alias("_rare"))
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    marked = people.join(broadcast_if_small(rare), same, "left")
    return marked.select(
        patient_codes("PatientID", secret).alias("patient_code"),
        *[F.when(F.col("_rare").isNull(), F.col(t)).alias(t) for t in TRAITS], *FACTS,
    )
