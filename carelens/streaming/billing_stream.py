"""Invoiced amount and invoice count per billing month, kept current as
invoices arrive.

A streaming aggregation: Spark keeps one state row per month in its state
store (checkpointed), so memory follows the number of months, not invoices.
Each trigger writes the complete, small result table, replacing the last
one, so a batch retried after a failure cannot count twice. Exact double
postings count each time, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens import schemas
from carelens.plans import star


class BillingByMonthStream:
    def __init__(self, spark: SparkSession, source_dir: str, store_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store_dir.rstrip("/")

    @property
    def result_path(self) -> str:
        return f"{self.store}/billing_by_month"

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every invoice file available now, then stop; the checkpoint
        lets the next call resume after the last finished batch."""
        reader = self.spark.readStream.schema(schemas.BILLING)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        totals = star.billing_by_month_unordered(reader.parquet(self.source_dir))
        query = (
            totals.writeStream.outputMode("complete")
            .foreachBatch(self._publish)
            .option("checkpointLocation", f"{self.store}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _publish(self, snapshot: DataFrame, batch_id: int) -> None:
        snapshot.coalesce(1).write.mode("overwrite").parquet(self.result_path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.result_path).orderBy("Month")
