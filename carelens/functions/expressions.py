"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- dates -----------------------------------------------------------------

# Shapes of a booking day the front desk writes: year-month-day, or
# day/month/year; day and month may be unpadded.
ISO_DAY = r"^\d{4}-\d{1,2}-\d{1,2}$"
DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_mixed_date(col="appointment_date") -> Column:
    """Parse booking-day text written either way the front desk writes it.

    Text containing ``/`` is day/month/year (unpadded day and month allowed),
    anything else year-month-day. Missing, empty, impossible (``2024-02-30``)
    or otherwise shaped text gives NULL rather than failing the job.

    The shape is checked first and the text then goes through Spark's
    built-in string-to-date cast, which is several times cheaper per row
    than a pattern-driven parser; day-first text is reordered before the
    cast.
    """
    text = _c(col)
    parts = F.split(text, "/")
    day_first = F.when(
        text.rlike(DAY_FIRST), F.try_to_date(F.concat_ws("-", parts.getItem(2), parts.getItem(1), parts.getItem(0)))
    )
    iso = F.when(text.rlike(ISO_DAY), F.try_to_date(text))
    return F.when(text.contains("/"), day_first).otherwise(iso)


def date_fixed_flag(col="appointment_date") -> Column:
    """True when the day was written day-first (the text holds ``/``); NULL text is false."""
    return F.coalesce(_c(col).contains("/"), F.lit(False))


# --- arithmetic --------------------------------------------------------------

def round2(col) -> Column:
    """Round half up to two places (on the decimal value of the double)."""
    return F.round(_c(col), 2)


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num, den) -> Column:
    """``100 * num / den``, NULL when ``den`` is 0."""
    return F.try_divide(_c(num).cast("double") * F.lit(100.0), _c(den).cast("double"))


# --- categories --------------------------------------------------------------

# Age bands of the reports, upper bounds inclusive; ages above 55 and
# missing ages fall into the last band.
AGE_BANDS = [(25, "18-25"), (35, "26-35"), (45, "36-45"), (55, "46-55")]
AGE_BAND_REST = "56+"


def age_group(col="patient_age") -> Column:
    age = _c(col)
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(age <= upper, label) if expr is None else expr.when(age <= upper, label)
    return expr.otherwise(AGE_BAND_REST)


CRISIS_TYPE = "Crisis Intervention"


def crisis_exact(col="appointment_type") -> Column:
    """The report test: the type equals ``Crisis Intervention``; NULL is false."""
    return F.coalesce(_c(col) == F.lit(CRISIS_TYPE), F.lit(False))


def crisis_keyword(col="appointment_type") -> Column:
    """The dashboard test: lower-cased type contains ``crisis`` or ``emergency``; NULL is false."""
    text = F.lower(_c(col))
    return F.coalesce(text.contains("crisis") | text.contains("emergency"), F.lit(False))


def is_crisis(col="appointment_type", mode: str = "exact") -> Column:
    """Crisis test by ``mode``: ``exact`` (workbook) or ``keyword`` (dashboard)."""
    if mode == "exact":
        return crisis_exact(col)
    if mode == "keyword":
        return crisis_keyword(col)
    raise ValueError(f"unknown crisis mode: {mode}")


def band_report(score) -> Column:
    """Workbook band: NULL 'N/A', above 4 'High', at least 3 'Medium', else 'Needs Improvement'."""
    s = _c(score)
    return (
        F.when(s.isNull(), "N/A")
        .when(s > 4.0, "High")
        .when(s >= 3.0, "Medium")
        .otherwise("Needs Improvement")
    )


def band_dashboard(score) -> Column:
    """Dashboard band over half-open ranges (0, 3.5], (3.5, 4.2], (4.2, 5]; otherwise NULL."""
    s = _c(score)
    return (
        F.when((s > 0) & (s <= 3.5), "Needs Improvement")
        .when((s > 3.5) & (s <= 4.2), "Medium")
        .when((s > 4.2) & (s <= 5.0), "High")
    )


def performance_band(score, scheme: str = "report") -> Column:
    """Performance band by ``scheme``: ``report`` (workbook) or ``dashboard``."""
    if scheme == "report":
        return band_report(score)
    if scheme == "dashboard":
        return band_dashboard(score)
    raise ValueError(f"unknown band scheme: {scheme}")


def label_bool(col, yes: str = "Yes", no: str = "No") -> Column:
    """Relabel a boolean; NULL stays NULL."""
    b = _c(col)
    return F.when(b, F.lit(yes)).when(~b, F.lit(no))


# --- text --------------------------------------------------------------------

# White space as Python's str.isspace() knows it: the ASCII controls \t \n
# \v \f \r and 0x1C-0x1F, NEL, and every Unicode space, line and paragraph
# separator (the last of which is U+3000).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_text(col) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def inr_text(col) -> Column:
    """Indian-rupee display text.

    The value is truncated toward zero, then written ``₹``, a minus sign if
    negative, and the digits grouped as the last three then pairs
    (``₹1,00,000``). NULL shows as ``₹0``.
    """
    whole = F.coalesce(_c(col).cast("double").cast("long"), F.lit(0))
    digits = F.abs(whole).cast("string")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit("₹"), sign, grouped)


def money_text(col, prefix: str = "INR ") -> Column:
    """Amount with thousands separators and two decimals after ``prefix``
    (``INR 1,234.00``, or ``$1,234.00`` with ``prefix="$"``); NULL stays NULL."""
    return F.concat(F.lit(prefix), F.format_number(_c(col).cast("double"), 2))


def pct_text(col, digits: int = 1) -> Column:
    """A percentage with ``digits`` decimals and a percent sign (``85.0%``)."""
    return F.concat(F.format_number(_c(col).cast("double"), digits), F.lit("%"))
