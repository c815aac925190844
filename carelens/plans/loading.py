"""Loading of the booking and billing tables under their declared keys.

Every table has a key, and appointments and invoices refer to others. A row that
breaks a key is set aside, in full and with the reason, instead of spoiling every
later join. Only accepted rows count as referred to, so tables are loaded in an
order in which each comes after those it refers to.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.small import broadcast_if_small
from carelens.session import checkpointed
from carelens.sources.store import TableStore


@dataclass(frozen=True)
class Keys:
    """A table's key, and the tables that its columns refer to with the reason for a row that refers to nothing."""

    key: str
    references: dict[str, tuple[str, str]] = field(default_factory=dict)


# In loading order; a row's reason is the first reference it breaks, in the order given here.
STAR_KEYS = {
    "patients": Keys("PatientID"),
    "clinicians": Keys("ClinicianID"),
    "appointments": Keys("AppointmentID", {
        "PatientID": ("patients", "unknown_patient"), "ClinicianID": ("clinicians", "unknown_clinician"),
    }),
    "billing": Keys("InvoiceID", {
        "PatientID": ("patients", "unknown_patient"), "AppointmentID": ("appointments", "unknown_appointment"),
    }),
}
DUPLICATE = "duplicate_key"


def mark_broken_references(rows: DataFrame, keys: Keys, accepted: dict[str, DataFrame], declared: dict[str, Keys]) -> DataFrame:
    """Add ``reason``: the first reference that leads to no accepted row, else NULL.

    Each id is looked up once, however many rows hold it, and only the ids that
    lead nowhere are joined back. A NULL refers to nothing.
    """
    reason = F.lit(None).cast("string")
    for column, (table, name) in reversed(keys.references.items()):
        known = accepted[table].select(F.col(declared[table].key).alias(column))
        unknown = rows.select(column).distinct().join(known, column, "left_anti").select(F.col(column).alias(f"_{name}"))
        rows = rows.join(broadcast_if_small(unknown), F.col(column) == F.col(f"_{name}"), "left")
        reason = F.when(F.col(column).isNull() | F.col(f"_{name}").isNotNull(), name).otherwise(reason)
    return rows.withColumn("reason", reason)


def split_by_keys(
    rows: DataFrame, keys: Keys, accepted: dict[str, DataFrame], declared: dict[str, Keys] = STAR_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and rejected ones with their ``reason``.

    Of rows with sound references that share a key, the first is accepted. Rows get
    a number for that, so a key that very many rows share is reduced to its least
    number before any data moves, and no task sees all of its rows.
    """
    columns = rows.columns
    marked = mark_broken_references(rows, keys, accepted, declared).select(*columns, "reason")
    marked = checkpointed(marked.withColumn("_row", F.monotonically_increasing_id()), "loading")
    first = marked.where(F.col("reason").isNull()).groupBy(keys.key).agg(F.min("_row").alias("_row")).select("_row")
    return (
        marked.join(first, "_row", "left_semi").select(columns),
        marked.join(first, "_row", "left_anti").select(*columns, F.coalesce("reason", F.lit(DUPLICATE)).alias("reason")),
    )


def load_tables(tables: dict[str, DataFrame], store: TableStore, declared: dict[str, Keys] = STAR_KEYS) -> DataFrame:
    """Load ``tables`` into ``store``, replacing what an earlier run loaded.

    The store then holds each table's accepted rows under its name, and the
    others under ``rejected_<name>``. Returns one row per rejected row:
    source_table, record_id and reason.
    """
    version, accepted, rejected = store.new_version(), {}, []
    for name, keys in declared.items():
        good, bad = split_by_keys(tables[name], keys, accepted, declared)
        accepted[name] = version.write(name, good)
        bad = version.write(f"rejected_{name}", bad)
        rejected.append(bad.select(F.lit(name).alias("source_table"), F.col(keys.key).alias("record_id"), "reason"))
    version.publish()
    return reduce(DataFrame.unionByName, rejected)
