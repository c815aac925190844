"""Cleaning of the raw booking log.

The order of the repairs is part of their meaning:

1. parse the booking day (day-first text flagged),
2. replace negative fees with the exact median fee of the booking's type,
   taken over all raw rows,
3. drop impossible ages (below 5 or above 100; missing kept),
4. fill a missing therapist name from the surviving rows of the same id,
5. clear satisfaction scores of bookings that were not attended,
6. remove exact repeats over the 17 booking columns (the day-first flag
   included, so the same booking in two spellings survives twice),

then add calendar, age-group and revenue columns.

Plan shape at scale: the medians and the name donors are two small side
aggregates over 2-3 pruned columns of the raw log, each bounded by the number
of distinct types or therapist ids; after a size check they are applied as
literal maps (or, if larger, broadcast joins). The main
pass is a single scan and one shuffle that brings equal bookings together.
Few bookings repeat, so they aren't looked for before the shuffle: a scan's task
would have to remember every booking it reads, and runs out of memory on a large log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens import schemas
from carelens.functions import age_group, date_fixed_flag, parse_mixed_date
from carelens.operators.small import broadcast_if_small, map_lookup
from carelens.sources.tables import require_columns

MIN_AGE = 5
MAX_AGE = 100

_RAW = schemas.VISITS_RAW.fieldNames()


def valid_age(lo: int = MIN_AGE, hi: int = MAX_AGE) -> Column:
    age = F.col("patient_age")
    return age.isNull() | age.between(lo, hi)


def parse_dates(raw: DataFrame) -> DataFrame:
    """Step 1: the booking day as a date plus ``date_fixed_flag``."""
    require_columns(raw, _RAW, "visits_raw")
    cols = [parse_mixed_date().alias(c) if c == "appointment_date" else F.col(c) for c in raw.columns]
    return raw.select(*cols, date_fixed_flag().alias("date_fixed_flag"))


def fee_medians(raw: DataFrame) -> DataFrame:
    """Per non-null appointment type: exact median of its non-negative fees.

    ``median_fee`` interpolates (mean of the two middle values for an even
    count) and is NULL when the type has no such fee; ``fee_count`` counts
    those fees and ``negative_count`` the type's negative fees. Spark's exact
    median keeps one counter per distinct fee per type, so its memory follows
    the number of distinct fees, not rows, and it pre-aggregates map-side.
    """
    require_columns(raw, ["appointment_type", "session_fee"], "visits_raw")
    fee = F.col("session_fee")
    ok = F.when(fee >= 0, fee)
    return (
        raw.where(F.col("appointment_type").isNotNull())
        .groupBy("appointment_type")
        .agg(
            F.median(ok).alias("median_fee"),
            F.count(ok).alias("fee_count"),
            F.count_if(fee < 0).alias("negative_count"),
        )
    )


def impute_negative_fees(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Step 2: a fee below 0 becomes its type's median, or 0 without one.

    ``medians`` has columns ``appointment_type`` and ``median_fee``, one row
    per type: few enough to apply as a literal map, else joined.
    """
    fee = F.col("session_fee")
    lookup = map_lookup(medians, "appointment_type", "median_fee")
    if lookup is not None:
        fixed = F.when(fee < 0, F.coalesce(lookup(F.col("appointment_type")), F.lit(0.0))).otherwise(fee)
        return df.select([fixed.alias(c) if c == "session_fee" else F.col(c) for c in df.columns])
    table = broadcast_if_small(
        medians.select(F.col("appointment_type").alias("_fee_type"), F.col("median_fee").alias("_median_fee"))
    )
    fixed = F.when(fee < 0, F.coalesce(F.col("_median_fee"), F.lit(0.0))).otherwise(fee)
    joined = df.join(table, F.col("appointment_type") == F.col("_fee_type"), "left")
    return joined.select([fixed.alias(c) if c == "session_fee" else F.col(c) for c in df.columns])


def drop_invalid_ages(df: DataFrame, lo: int = MIN_AGE, hi: int = MAX_AGE) -> DataFrame:
    """Step 3: keep ages in ``[lo, hi]`` and missing ages."""
    return df.where(valid_age(lo, hi))


def name_donors(df: DataFrame) -> DataFrame:
    """Per therapist id, the greatest non-null name (by code point) among ``df``'s rows.

    The greatest is taken from the set of an id's names, as Spark finds the greatest text
    of a column by sorting every row.
    """
    return (
        df.where(F.col("therapist_name").isNotNull())
        .groupBy("therapist_id")
        .agg(F.array_max(F.collect_set("therapist_name")).alias("donor_name"))
    )


def backfill_names(df: DataFrame, donors: DataFrame) -> DataFrame:
    """Step 4: a missing name takes its id's donor name; names are never overwritten.

    ``donors`` has one row per therapist id: few enough to apply as a
    literal map, else joined.
    """
    lookup = map_lookup(donors, "therapist_id", "donor_name")
    if lookup is not None:
        filled = F.coalesce(F.col("therapist_name"), lookup(F.col("therapist_id")))
        return df.select([filled.alias(c) if c == "therapist_name" else F.col(c) for c in df.columns])
    table = broadcast_if_small(
        donors.select(F.col("therapist_id").alias("_donor_id"), F.col("donor_name").alias("_donor_name"))
    )
    joined = df.join(table, F.col("therapist_id") == F.col("_donor_id"), "left")
    filled = F.coalesce(F.col("therapist_name"), F.col("_donor_name"))
    return joined.select([filled.alias(c) if c == "therapist_name" else F.col(c) for c in df.columns])


def null_unattended_scores(df: DataFrame) -> DataFrame:
    """Step 5: no satisfaction score for a booking that was not attended."""
    score = F.when(F.col("attended"), F.col("satisfaction_score")).cast("double")
    return df.select([score.alias(c) if c == "satisfaction_score" else F.col(c) for c in df.columns])


def equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` dealt out so that equal bookings meet in one task: by patient and day.

    Grouping by all booking columns, or by patient and day, then needs no further
    shuffle, and a task holds its share of the bookings only. An id that very many
    bookings share is spread over its days.
    """
    return df.repartition("patient_id", "appointment_date")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Step 6: one row per distinct 17-column booking; NULL equals NULL."""
    return equal_rows_together(df).dropDuplicates(schemas.DEDUP_COLUMNS)


def add_derived(df: DataFrame) -> DataFrame:
    """Calendar, age-group and revenue columns; calendar columns are NULL for a NULL day."""
    d = F.col("appointment_date")
    dow = F.dayofweek(d)
    return df.select(
        *schemas.DEDUP_COLUMNS,
        F.date_format(d, "MMMM").alias("month"),
        F.month(d).alias("month_num"),
        F.year(d).alias("year"),
        F.when(d.isNotNull(), F.concat(F.lit("Q"), F.quarter(d).cast("string"))).alias("quarter"),
        age_group().alias("age_group"),
        F.when(F.col("payment_status") == "Paid", F.col("session_fee")).otherwise(F.lit(0.0)).alias("revenue"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def repair(raw: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Steps 1-5 over every raw row (invalid ages still present, unflagged).

    ``medians`` defaults to :func:`fee_medians` of ``raw``; an approximate
    lookup can be passed instead for very large logs.
    """
    parsed = parse_dates(raw)
    medians = fee_medians(raw) if medians is None else medians
    fixed = impute_negative_fees(parsed, medians)
    donors = name_donors(raw.where(valid_age()).select("therapist_id", "therapist_name"))
    named = backfill_names(fixed, donors)
    return null_unattended_scores(named)


def unparseable_days(raw: DataFrame) -> DataFrame:
    """Raw rows whose day text is present but cannot be read as a day."""
    return raw.where(F.col("appointment_date").isNotNull() & parse_mixed_date().isNull())


def clean_visits(raw: DataFrame, medians: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """The 24-column cleaned booking table.

    By default a booking whose day text cannot be read keeps a NULL day;
    with ``strict=True`` the job fails instead, naming one such text.
    """
    if strict:
        bad = unparseable_days(raw).select("appointment_date").limit(1).collect()
        if bad:
            raise ValueError(f"unreadable booking day in visits_raw: {bad[0][0]!r}")
    repaired = repair(raw, medians)
    return add_derived(drop_exact_duplicates(drop_invalid_ages(repaired)))


# --- audit ---------------------------------------------------------------------

AUDIT_MEASURES = [
    "Rows Before",
    "Rows After",
    "Rows Dropped",
    "Date Format (DD/MM/YYYY)",
    "Negative Session Fees",
    "Invalid Age (Dropped)",
    "Missing Therapist Names",
    "Invalid Satisfaction Scores",
    "Exact Duplicate Rows",
]


def audit_of(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The audit of a raw log and its cleaned table, one row per measure.

    Date, fee and age counts are over all raw rows; name and score counts over rows
    that survive the age drop, before repeats are removed. Whatever else is missing
    from the cleaned table was a repeat, so a stored table only needs to be counted.
    """
    valid = valid_age()
    found = raw.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(date_fixed_flag()).alias("slash"),
        F.count_if(F.col("session_fee") < 0).alias("neg_fee"),
        F.count_if(~valid).alias("bad_age"),
        F.count_if(valid & F.col("therapist_name").isNull()).alias("no_name"),
        F.count_if(valid & ~F.col("attended") & F.col("satisfaction_score").isNotNull()).alias("bad_score"),
    )
    before, after, bad_age = F.col("before"), F.col("after"), F.col("bad_age")
    counts = [before, after, before - after, F.col("slash"), F.col("neg_fee"), bad_age, F.col("no_name"), F.col("bad_score"), before - bad_age - after]
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), n.alias("row_count")) for name, n in zip(AUDIT_MEASURES, counts, strict=True)])
    return found.crossJoin(cleaned.agg(F.count(F.lit(1)).alias("after"))).select(F.inline(pairs))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """What cleaning found and removed, one row per measure.

    Law: Rows Before - Invalid Age (Dropped) - Exact Duplicate Rows = Rows After.
    """
    require_columns(raw, _RAW, "visits_raw")
    return audit_of(raw, clean_visits(raw))
