"""Column expressions shared by the cleaning, report and dashboard jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the task.
"""

from carelens.functions.expressions import (
    age_group,
    band_dashboard,
    band_report,
    crisis_exact,
    crisis_keyword,
    date_fixed_flag,
    inr_text,
    is_crisis,
    label_bool,
    money_text,
    parse_mixed_date,
    pct,
    pct_text,
    performance_band,
    ratio,
    round2,
    strip_text,
)

__all__ = [
    "age_group",
    "band_dashboard",
    "band_report",
    "crisis_exact",
    "crisis_keyword",
    "date_fixed_flag",
    "inr_text",
    "is_crisis",
    "label_bool",
    "money_text",
    "parse_mixed_date",
    "pct",
    "pct_text",
    "performance_band",
    "ratio",
    "round2",
    "strip_text",
]
