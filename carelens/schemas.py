"""Declared schemas of the clinic tables.

Every reader applies these types explicitly instead of inferring them, so a
job fails early, naming the column, when an input lacks one it needs.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(10, 2)

# The raw booking log, one booking per row, no key.
VISITS_RAW = _schema(
    ("patient_id", StringType()),
    ("appointment_date", StringType()),
    ("therapist_name", StringType()),
    ("therapist_id", StringType()),
    ("department", StringType()),
    ("appointment_type", StringType()),
    ("patient_age", IntegerType()),
    ("patient_gender", StringType()),
    ("city", StringType()),
    ("session_duration_mins", IntegerType()),
    ("attended", BooleanType()),
    ("session_fee", DoubleType()),
    ("payment_status", StringType()),
    ("satisfaction_score", DoubleType()),
    ("wait_time_days", IntegerType()),
    ("referral_source", StringType()),
)

# The 17 columns that identify a booking after date parsing; exact repeats
# over these are removed.
DEDUP_COLUMNS = [
    "patient_id",
    "appointment_date",
    "therapist_name",
    "therapist_id",
    "department",
    "appointment_type",
    "patient_age",
    "patient_gender",
    "city",
    "session_duration_mins",
    "attended",
    "session_fee",
    "payment_status",
    "satisfaction_score",
    "wait_time_days",
    "referral_source",
    "date_fixed_flag",
]

# The cleaned booking table.
VISITS = _schema(
    ("patient_id", StringType()),
    ("appointment_date", DateType()),
    ("therapist_name", StringType()),
    ("therapist_id", StringType()),
    ("department", StringType()),
    ("appointment_type", StringType()),
    ("patient_age", IntegerType()),
    ("patient_gender", StringType()),
    ("city", StringType()),
    ("session_duration_mins", IntegerType()),
    ("attended", BooleanType()),
    ("session_fee", DoubleType()),
    ("payment_status", StringType()),
    ("satisfaction_score", DoubleType()),
    ("wait_time_days", IntegerType()),
    ("referral_source", StringType()),
    ("date_fixed_flag", BooleanType()),
    ("month", StringType()),
    ("month_num", IntegerType()),
    ("year", IntegerType()),
    ("quarter", StringType()),
    ("age_group", StringType()),
    ("revenue", DoubleType()),
    ("is_weekend", BooleanType()),
)

# The BI extract: the cleaned table with text dates and Yes/No flags.
BI_EXTRACT = StructType(
    [
        StructField(f.name, StringType(), True)
        if f.name in ("appointment_date", "attended", "date_fixed_flag", "is_weekend")
        else f
        for f in VISITS.fields
    ]
)

PATIENTS = _schema(
    ("PatientID", StringType()),
    ("Name", StringType()),
    ("Age", IntegerType()),
    ("Gender", StringType()),
    ("Location", StringType()),
    ("InsuranceType", StringType()),
    ("AdmissionDate", DateType()),
)

CLINICIANS = _schema(
    ("ClinicianID", StringType()),
    ("Name", StringType()),
    ("Specialization", StringType()),
    ("Qualification", StringType()),
    ("Experience_Yrs", IntegerType()),
    ("HireDate", DateType()),
)

APPOINTMENTS = _schema(
    ("AppointmentID", StringType()),
    ("PatientID", StringType()),
    ("ClinicianID", StringType()),
    ("Date", DateType()),
    ("Duration_Min", IntegerType()),
    ("Status", StringType()),
    ("SessionType", StringType()),
)

BILLING = _schema(
    ("InvoiceID", StringType()),
    ("AppointmentID", StringType()),
    ("PatientID", StringType()),
    ("Amount", MONEY),
    ("Discount", MONEY),
    ("Final_Amount", MONEY),
    ("PaymentStatus", StringType()),
    ("PaymentMode", StringType()),
    ("Date", DateType()),
)

FEEDBACK = _schema(
    ("PatientID", StringType()),
    ("SatisfactionScore", IntegerType()),
    ("ImprovementIndex", IntegerType()),
    ("Comments", StringType()),
)

# The master reporting table: appointments with patient, clinician and
# invoice details.
MASTER = _schema(
    ("AppointmentID", StringType()),
    ("PatientID", StringType()),
    ("ClinicianID", StringType()),
    ("Date", DateType()),
    ("Duration_Min", IntegerType()),
    ("Status", StringType()),
    ("SessionType", StringType()),
    ("Name_patient", StringType()),
    ("Age", IntegerType()),
    ("Gender", StringType()),
    ("Location", StringType()),
    ("InsuranceType", StringType()),
    ("AdmissionDate", DateType()),
    ("Name_clinician", StringType()),
    ("Specialization", StringType()),
    ("Qualification", StringType()),
    ("Experience_Yrs", IntegerType()),
    ("HireDate", DateType()),
    ("Amount", MONEY),
    ("Discount", MONEY),
    ("Final_Amount", MONEY),
    ("PaymentStatus", StringType()),
    ("PaymentMode", StringType()),
    ("Month", StringType()),
    ("Year", IntegerType()),
    ("Revenue", MONEY),
)

TABLES = {
    "visits_raw": VISITS_RAW,
    "patients": PATIENTS,
    "clinicians": CLINICIANS,
    "appointments": APPOINTMENTS,
    "billing": BILLING,
    "feedback": FEEDBACK,
}
