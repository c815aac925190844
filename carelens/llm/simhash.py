"""Near-duplicate groups from SimHash fingerprints by multi-index hashing.

A fingerprint is split into two segments. It is filed under every member of
the Hamming ball of radius one around each segment, the other segment
unchanged. Two fingerprints within two bits then always meet under some key:
if both differences lie in one segment, under the value between them; if each
segment has one, under one's first and the other's second segment. And since
all that meet are one bit from the key, at most 65 fingerprints ever do, so no
key is hot and groups are linked through their least member, not by pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.text import add_columns
from carelens.session import checkpointed

SEED = 42
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(words: list[bytes], size: int) -> int:
    """Bits set in more than half of the XXH64 hashes of ``size``-word shingles, as a signed number."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - size + 1)]
    ends = ends[min(size, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits((2 * counts > len(hashes)).ravel(), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the 64-bit fingerprint (bits as a long) of every whole text, A-Z lower-cased.

    Texts of fewer words than a shingle are hashed whole; null, empty and blank ones are zero.
    """

    def run(part: pa.RecordBatch) -> dict:
        texts = part[text].cast(pa.large_binary())
        return {"bits": [fingerprint((t.as_py() or b"").lower().split(), shingle) for t in texts]}

    return add_columns(docs, "bits long", run, text, (key,))


def links(known: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all of the distinct fingerprints ``bits`` within two bits of each other."""
    # Member 0 of the balls is the fingerprint itself; members 1 to 32 change the first segment, the rest the second.
    member = F.explode(F.sequence(F.lit(0), F.lit(64))).alias("member")
    changed = F.expr("CASE WHEN member = 0 THEN bits ELSE bits ^ shiftleft(1L, member - 1) END")
    # A fingerprint is small but makes 65 rows, so partitions are set by number and not by size,
    # and rows go to their entry's partition before they are aggregated: few meet earlier.
    parts = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By a hash of the bits: rows that are already spread by the bits themselves would stay where they are.
    tables = known.select("bits").repartition(parts, F.xxhash64("bits")).select("bits", member).select(
        changed.alias("entry"),
        F.expr("CASE WHEN member = 0 THEN 0L ELSE shiftleft(1L, member - 1) END").alias("change"),
        F.expr("CASE WHEN member = 0 THEN 1 ELSE 0 END").alias("itself"),
    )
    # An entry's fingerprints are known from the bits they change, so a key needs no list.
    met = tables.repartition(parts, "entry").groupBy("entry").agg(F.bit_or("change").alias("changes"), F.max("itself").alias("itself"))
    met = met.where("bit_count(changes) + itself > 1")
    found = F.expr(
        "concat(transform(filter(sequence(0, 63), i -> getbit(changes, i) = 1), i -> entry ^ shiftleft(1L, i)),"
        " CASE WHEN itself = 1 THEN array(entry) ELSE array() END)"
    )
    pairs = met.select(found.alias("found")).select(F.explode("found").alias("a"), F.array_min("found").alias("b"))
    return pairs.where("a != b AND bit_count(a ^ b) <= 2")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts whose fingerprints are linked at ``max_distance`` (0 or 2) or fewer bits.

    One row per input row: the key, fingerprint (16 lower-case hex digits) and
    component_id, the least key that a chain of links reaches, itself
    included. Texts without words have fingerprint zero and are linked like
    any other. A NULL key gets a row; it names a component only if all its keys are NULL.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    marked = checkpointed(fingerprints(docs, shingle, key, text), "fingerprints")
    # Copies share a fingerprint: they meet here, before anything is joined.
    known = marked.groupBy("bits").agg(F.min(key).alias("_least"))
    if max_distance:
        groups = connected_components(links(known.select("bits"))).withColumnsRenamed({"node": "bits", "component": "_group"})
        known = known.join(groups, "bits", "left").withColumn("_group", F.coalesce("_group", "bits"))
        least = known.groupBy("_group").agg(F.min("_least").alias("component_id"))
        known = known.join(least, "_group")
    else:
        known = known.withColumnRenamed("_least", "component_id")
    return marked.join(known.select("bits", "component_id"), "bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
