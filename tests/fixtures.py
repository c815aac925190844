"""Small booking logs built by the tests.

Every row here is made up for the tests: invented patient ids, therapist
names and fees chosen so each cleaning rule and report edge is hit once.
"""

from __future__ import annotations

from carelens import schemas

# Columns: patient, day text, therapist id, name, type, age, attended, fee,
# status, score, wait. Department, gender, city, duration and referral hold
# one constant value.
EDGE_ROWS = [
    ("P1", "2023-01-01", "T01", "A", "Follow-up", 25, True, 600.0, "Paid", 5.0, 3),
    ("P1", "2023-01-01", "T01", "A", "Follow-up", 25, True, 600.0, "Paid", 5.0, 3),
    ("P1", "01/01/2023", "T01", "A", "Follow-up", 25, True, 600.0, "Paid", 5.0, 3),
    ("P2", "03/04/2024", "T01", None, "Follow-up", 26, True, -550.0, "Paid", 4.0, 4),
    ("P3", "2024-12-30", "T02", "B", "Follow-up", 105, True, 701.0, "Pending", 3.0, 7),
    ("P4", "2024-12-31", "T02", "B", "Follow-up", 100, False, 800.0, "Waived", 2.0, 8),
    ("P5", "2024-01-06", "T03", None, "Crisis Intervention", 5, True, -1200.0, "Pending", None, 0),
    ("P6", "2023-12-31", "T02", "B", "Follow-up", 4, True, 750.0, "Paid", 1.0, 21),
]


def raw_frame(spark, rows=EDGE_ROWS, department="Depression", city="Ostwick"):
    full = [
        (p, d, name, tid, department, typ, age, "Female", city, 60, att, fee, status, score, wait, "Self-referral")
        for (p, d, tid, name, typ, age, att, fee, status, score, wait) in rows
    ]
    return spark.createDataFrame(full, schemas.VISITS_RAW)
