"""Keep the cleaned booking table current while the raw log arrives in files.

The cleaned table must always equal the batch cleaning over everything
received so far, even though three repairs depend on the whole log: the
per-type median fee, the per-therapist donor name, and repeat removal. Each
micro-batch therefore

1. lands its raw rows, in a part for each booking month and batch (a retried
   batch replaces its own parts);
2. advances three small versioned state tables, version = batch id, each
   built from the previous version plus the batch: the fee histogram per
   (type, fee) from which exact medians follow, the donor name per
   therapist id, and a month index of which months hold negative fees or
   missing names per type and id;
3. finds the months to rewrite: those the batch touched, plus those holding
   negative fees of a type whose median moved or missing names of an id
   whose donor changed;
4. re-cleans just those months from the landed rows with the current medians
   and donors and replaces their parts of the cleaned table (and, optionally, of
   the monthly revenue table).

Landed rows and cleaned months are published together, as one version of the
store: readers see a batch whole or not at all. :meth:`CleanVisitsStream.compact`
merges the small files that many batches leave behind.

Repeats always share a booking day, so removing them within a month is
removing them over the whole table. State size follows the number of
distinct fees, therapist ids and months, never the number of rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import schemas
from carelens.functions import parse_mixed_date
from carelens.operators import cleaning
from carelens.operators.measures import rows, sum0
from carelens.plans.pipeline import CONCURRENT_WRITES
from carelens.sources.store import TableStore, Version
from carelens.streaming.store import overwrite_partitions, read_if_exists

MONTH_KEY = "_month_key"
UNDATED = 0

# Stored parts are named landed/<month>/<batch> and cleaned/<month>. Rows of merged batches have a number that no batch has.
LANDED, CLEANED, MERGED = "landed", "cleaned", -1
ROWS_PER_FILE = 1_000_000

_HIST_DDL = "appointment_type string, session_fee double, n bigint"
_DONOR_DDL = "therapist_id string, donor_name string"
_INDEX_DDL = f"{MONTH_KEY} int, appointment_type string, therapist_id string, neg_rows bigint, unnamed_rows bigint"


def month_key(date_col: Column) -> Column:
    """yyyymm of a booking day as an int, 0 for an undated booking."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(UNDATED))


class CleanVisitsStream:
    """Incremental cleaning of a raw booking log arriving as Parquet files.

    ``store_dir`` holds the landed rows, the state, the cleaned table and
    the streaming checkpoint; it must be shared storage.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store_dir: str, with_monthly: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store_dir.rstrip("/")
        self.with_monthly = with_monthly
        self.tables = TableStore(spark, f"{self.store}/tables")

    # -- paths -------------------------------------------------------------------
    @property
    def monthly_path(self) -> str:
        return f"{self.store}/monthly_revenue"

    def _state_path(self, kind: str, version: int) -> str:
        return f"{self.store}/state/{kind}/v={version}"

    # -- stream ------------------------------------------------------------------
    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every file available now, then stop; progress is kept in the
        checkpoint, so the next call resumes after the last finished batch."""
        reader = self.spark.readStream.schema(schemas.VISITS_RAW)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(self.source_dir)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.store}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = self.tables.new_version(keep_tables=True)
        batch = batch.select(schemas.VISITS_RAW.fieldNames()).withColumn(MONTH_KEY, month_key(parse_mixed_date()))
        for part in self._landed(version, batch=batch_id):  # of a try that was published and then repeated
            del version.tables[part]
        version.write_parts(batch, MONTH_KEY, lambda month: f"{LANDED}/{month}/{batch_id}")
        fresh = self._read_landed(version, batch=batch_id)

        old_hist, old_donors, old_index = (self._read_state(k, batch_id - 1) for k in ("hist", "donors", "index"))
        self._write_state("hist", batch_id, self._merge_hist(old_hist, fresh))
        self._write_state("donors", batch_id, self._merge_donors(old_donors, fresh))
        self._write_state("index", batch_id, self._merge_index(old_index, fresh))
        hist, donors, index = (self._read_state(k, batch_id) for k in ("hist", "donors", "index"))

        months = self._months_to_rewrite(fresh, old_hist, hist, old_donors, donors, index)
        if not months:
            return
        cleaned = self._clean(self._read_landed(version, months=months), hist, donors)
        names = [f"{CLEANED}/{month}" for month in months]
        for name in names:  # a month may have no row left
            version.tables.pop(name, None)
        version.write_parts(cleaned, MONTH_KEY, lambda month: f"{CLEANED}/{month}")
        if self.with_monthly:
            monthly = (
                version.read(names, schemas.VISITS)
                .where(F.col("year").isNotNull())
                .groupBy("year", "month_num")
                .agg(rows().alias("appointments"), sum0("revenue").alias("revenue"))
                .withColumn(MONTH_KEY, F.col("year") * 100 + F.col("month_num"))
            )
            overwrite_partitions(monthly, self.monthly_path, [MONTH_KEY])
        version.publish()

    # -- stored parts --------------------------------------------------------------
    @staticmethod
    def _landed(version: Version, batch: int | None = None, months: list[int] | None = None) -> list[str]:
        """Names of the landed parts, of one batch or of some months."""
        named = [(name, name.split("/")) for name in version.tables if name.startswith(f"{LANDED}/")]
        return [
            name for name, (_, month, of_batch) in named
            if (batch is None or of_batch == str(batch)) and (months is None or int(month) in months)
        ]

    def _read_landed(self, version: Version, batch: int | None = None, months: list[int] | None = None) -> DataFrame:
        landed = version.read(self._landed(version, batch, months), schemas.VISITS_RAW)
        return landed.withColumn(MONTH_KEY, month_key(parse_mixed_date()))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge the files of each month into as few as ``rows_per_file`` allows, without changing a row.

        Merged files are published as one version, so a failure leaves the earlier
        files in place and running readers finish on them. The last batch's landed rows
        stay apart: it is the only one that the stream may try again.
        """
        version = self.tables.new_version(keep_tables=True)
        landed = self._landed(version)
        last = max((int(name.split("/")[2]) for name in landed), default=0)
        merged: dict[str, list[str]] = {}
        for name in version.tables:
            kind, month, *batch = name.split("/")
            if kind == CLEANED:
                merged[name] = [name]
            elif int(batch[0]) != last:
                merged.setdefault(f"{LANDED}/{month}/{MERGED}", []).append(name)

        def merge(name: str) -> None:
            schema = schemas.VISITS if name.startswith(f"{CLEANED}/") else schemas.VISITS_RAW
            version.write(name, self._in_few_files(version.read(merged[name], schema), rows_per_file))

        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            list(pool.map(merge, merged))
        for name, parts in merged.items():
            for old in set(parts) - {name}:
                del version.tables[old]
        version.publish()
        self.tables.remove_replaced()

    def _in_few_files(self, df: DataFrame, rows_per_file: int) -> DataFrame:
        """One month's rows in as many tasks as they need files. Tasks read the small files one after
        another; rows are dealt out anew only if there are too few files to share."""
        files = max(1, -(-df.count() // rows_per_file))
        return df.coalesce(files) if df.rdd.getNumPartitions() >= files else df.repartition(files)

    def files_per_month(self) -> DataFrame:
        """Bookings and data files of every month of the cleaned table."""
        return self.visits().groupBy("year", "month_num").agg(
            rows().alias("bookings"), F.count_distinct("_metadata.file_path").alias("files")
        )

    # -- state -------------------------------------------------------------------
    def _read_state(self, kind: str, version: int) -> DataFrame:
        ddl = {"hist": _HIST_DDL, "donors": _DONOR_DDL, "index": _INDEX_DDL}[kind]
        if version < 0:
            return self.spark.createDataFrame([], ddl)
        return read_if_exists(self.spark, self._state_path(kind, version), ddl)

    def _write_state(self, kind: str, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._state_path(kind, version))

    @staticmethod
    def _merge_hist(old: DataFrame, fresh: DataFrame) -> DataFrame:
        new = (
            fresh.where(F.col("appointment_type").isNotNull() & (F.col("session_fee") >= 0))
            .groupBy("appointment_type", "session_fee")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return old.unionByName(new).groupBy("appointment_type", "session_fee").agg(F.sum("n").alias("n"))

    @staticmethod
    def _merge_donors(old: DataFrame, fresh: DataFrame) -> DataFrame:
        new = cleaning.name_donors(fresh.where(cleaning.valid_age()))
        return old.unionByName(new).groupBy("therapist_id").agg(F.max("donor_name").alias("donor_name"))

    @staticmethod
    def _merge_index(old: DataFrame, fresh: DataFrame) -> DataFrame:
        new = fresh.groupBy(MONTH_KEY, "appointment_type", "therapist_id").agg(
            F.count_if(F.col("session_fee") < 0).alias("neg_rows"),
            F.count_if(F.col("therapist_name").isNull() & cleaning.valid_age()).alias("unnamed_rows"),
        )
        return (
            old.unionByName(new)
            .groupBy(MONTH_KEY, "appointment_type", "therapist_id")
            .agg(F.sum("neg_rows").alias("neg_rows"), F.sum("unnamed_rows").alias("unnamed_rows"))
        )

    @staticmethod
    def medians(hist: DataFrame) -> DataFrame:
        """Exact interpolated median per type from the weighted histogram."""
        return hist.groupBy("appointment_type").agg(
            F.percentile(F.col("session_fee"), F.lit(0.5), F.col("n")).alias("median_fee")
        )

    def _months_to_rewrite(self, fresh, old_hist, hist, old_donors, donors, index) -> list[int]:
        touched = fresh.select(MONTH_KEY).distinct()
        old_m = self.medians(old_hist).withColumnRenamed("median_fee", "_old")
        new_m = self.medians(hist)
        moved_types = (
            new_m.join(old_m, "appointment_type", "full")
            .where(~F.col("median_fee").eqNullSafe(F.col("_old")))
            .select("appointment_type")
        )
        changed_ids = (
            donors.join(old_donors.withColumnRenamed("donor_name", "_old"), "therapist_id", "full")
            .where(~F.col("donor_name").eqNullSafe(F.col("_old")))
            .select("therapist_id")
        )
        by_fee = index.where(F.col("neg_rows") > 0).join(moved_types, "appointment_type", "left_semi")
        by_name = index.where(F.col("unnamed_rows") > 0).join(changed_ids, "therapist_id", "left_semi")
        months = touched.unionByName(by_fee.select(MONTH_KEY)).unionByName(by_name.select(MONTH_KEY)).distinct()
        # Bounded by the number of months in the log: a few hundred keys at most.
        return sorted(r[0] for r in months.collect())

    def _clean(self, raw: DataFrame, hist: DataFrame, donors: DataFrame) -> DataFrame:
        parsed = cleaning.parse_dates(raw)
        fixed = cleaning.impute_negative_fees(parsed, self.medians(hist))
        valid = cleaning.drop_invalid_ages(fixed)
        named = cleaning.backfill_names(valid, donors)
        scored = cleaning.null_unattended_scores(named)
        return cleaning.add_derived(cleaning.drop_exact_duplicates(scored)).withColumn(MONTH_KEY, month_key(F.col("appointment_date")))

    # -- results -------------------------------------------------------------------
    def visits(self) -> DataFrame:
        """The current cleaned table, in the batch job's column order."""
        latest = self.tables.latest()
        return latest.read([name for name in latest.tables if name.startswith(f"{CLEANED}/")], schemas.VISITS)

    def monthly_revenue(self) -> DataFrame:
        """Current bookings and revenue per dated month."""
        return (
            self.spark.read.parquet(self.monthly_path)
            .select("year", "month_num", "appointments", "revenue")
            .orderBy("year", "month_num")
        )
