"""Merge arriving appointments and invoices into the stored master table.

An appointment's master rows depend only on its own appointment row, its
billing rows and the current patient and clinician dimensions. The stored
master table and the received appointments are partitioned by appointment
month; each received invoice is filed under its appointment's month, found
in the received appointments (a two-column scan), or under a "parked"
partition while its appointment has not arrived. Merging a batch rebuilds
only the months it touches -- for a day's new bookings, the current month --
from the received rows of those months plus the parked invoices, and
overwrites those month partitions.

Received rows are kept in a folder per batch, by month inside it. Merging the
same batch again after a failure replaces its whole folder, so it counts once
even if an invoice parked at first has a month by then. An
appointment first merged unbilled and later billed therefore ends with its
billed rows only; one billed twice ends with two rows, as the batch master
join gives. Appointment ids are unique in ``appointments``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators.master import build_master
from carelens.sources.sinks import write_parquet
from carelens.sources.tables import conform
from carelens.streaming.store import overwrite_partitions, read_if_exists

MONTH = "_month"
BATCH = "_batch"
PARKED = 0


def month_of(date_col: Column) -> Column:
    """yyyymm of a day as an int; 0 (the parked partition) when unknown."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(PARKED))


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


class MasterUpsert:
    """Stored master table kept current by merging batches.

    ``patients`` and ``clinicians`` are the current dimensions.
    """

    def __init__(self, spark: SparkSession, store_dir: str, patients: DataFrame, clinicians: DataFrame):
        self.spark = spark
        self.store = store_dir.rstrip("/")
        self.patients = patients
        self.clinicians = clinicians

    @property
    def master_path(self) -> str:
        return f"{self.store}/master"

    def _landed(self, table: str) -> str:
        return f"{self.store}/received/{table}"

    def _land(self, rows: DataFrame, table: str, batch_id: int) -> None:
        """Replace all that an earlier merge of this batch received."""
        write_parquet(rows.drop(BATCH), f"{self._landed(table)}/{BATCH}={batch_id}", partition_by=[MONTH])

    def _received(self, table: str, schema) -> DataFrame:
        return read_if_exists(self.spark, self._landed(table), f"{_ddl(schema)}, {MONTH} int, {BATCH} int")

    def merge_batch(self, batch_id: int, appointments: DataFrame | None, billing: DataFrame | None) -> None:
        """Merge one batch (either side may be missing); idempotent per ``batch_id``."""
        touched = []
        if appointments is not None:
            landed = conform(appointments, schemas.APPOINTMENTS, "appointments").withColumns(
                {MONTH: month_of(F.col("Date")), BATCH: F.lit(batch_id)}
            )
            self._land(landed, "appointments", batch_id)
            touched.append(
                self._received("appointments", schemas.APPOINTMENTS).where(F.col(BATCH) == batch_id).select(MONTH)
            )
        if billing is not None:
            bills = conform(billing, schemas.BILLING, "billing")
            homes = self._received("appointments", schemas.APPOINTMENTS).select(
                F.col("AppointmentID").alias("_home_id"), F.col(MONTH)
            )
            filed = (
                bills.join(homes, F.col("AppointmentID") == F.col("_home_id"), "left")
                .drop("_home_id")
                .withColumn(MONTH, F.coalesce(F.col(MONTH), F.lit(PARKED)))
                .withColumn(BATCH, F.lit(batch_id))
            )
            self._land(filed, "billing", batch_id)
            touched.append(
                self._received("billing", schemas.BILLING)
                .where((F.col(BATCH) == batch_id) & (F.col(MONTH) != PARKED))
                .select(MONTH)
            )
        if not touched:
            return
        months = touched[0]
        for t in touched[1:]:
            months = months.unionByName(t)
        # At most one small int per month of appointments.
        keys = sorted(r[0] for r in months.distinct().collect())
        if keys:
            self._rebuild(keys)

    def _rebuild(self, months: list[int]) -> None:
        appts = self._received("appointments", schemas.APPOINTMENTS).where(F.col(MONTH).isin(months))
        bills = self._received("billing", schemas.BILLING).where(F.col(MONTH).isin([*months, PARKED]))
        master = build_master(
            appts.drop(MONTH, BATCH), self.patients, self.clinicians, bills.drop(MONTH, BATCH)
        ).withColumn(MONTH, month_of(F.col("Date")))
        overwrite_partitions(master, self.master_path, [MONTH])

    def run_streams(self, appointments_dir: str, billing_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Merge every appointment and invoice file available now, one
        micro-batch at a time; each stream's checkpoint lets a restart resume
        after its last merged batch. Batch ids of the two streams are kept
        apart (appointments even, invoices odd)."""
        for table, schema, path, parity in (
            ("appointments", schemas.APPOINTMENTS, appointments_dir, 0),
            ("billing", schemas.BILLING, billing_dir, 1),
        ):
            reader = self.spark.readStream.schema(schema)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

            def merge(batch: DataFrame, epoch: int, table=table, parity=parity) -> None:
                sides = {"appointments": None, "billing": None}
                sides[table] = batch
                self.merge_batch(2 * epoch + parity, sides["appointments"], sides["billing"])

            query = (
                reader.parquet(path)
                .writeStream.foreachBatch(merge)
                .option("checkpointLocation", f"{self.store}/_checkpoint_{table}")
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()

    def master(self) -> DataFrame:
        """The stored master table in the batch job's column order."""
        return self.spark.read.parquet(self.master_path).select(schemas.MASTER.fieldNames())
