"""Token ids in fixed-width bit packing, written and read by Spark.

A store is a folder of Parquet files whose rows are blocks. A block holds
whole documents in ascending key order:

    shard, first_key, last_key   where the block belongs, for pruning
    shard_start                  ids in the shard before the block
    keys, offsets                its documents, and where each begins (and the last ends), in ids
    width, packed                every id in ``width`` bits, lowest bit first, without gaps

``width`` is the smallest that holds the vocabulary. Id number i of a block
begins at bit i * width, so any range can be unpacked on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from carelens.llm.text import slices
from carelens.llm.tokens import WordEncoder


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits."""
    if width % 8 == 0:  # whole bytes: the same layout without going through bits
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : width // 8].tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """Ids number ``first`` to ``first + count`` of a block, without reading the rest."""
    begin, end = first * width, (first + count) * width
    data = np.frombuffer(packed, np.uint8)[begin // 8 : -(-end // 8)]
    if width % 8 == 0:
        out = np.zeros((count, 4), np.uint8)
        out[:, : width // 8] = data.reshape(count, width // 8)
        return out.reshape(-1).view("<u4")
    bits = np.unpackbits(data, bitorder="little")[begin % 8 :][: count * width].reshape(count, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and store the ids in ascending key order.

    ``tokenizer`` is the tokenizer's definition. Null and empty texts are a
    single ``end_id``; null keys come first. Rows that share a key are ordered by
    a hash of their text and may fill several shards.
    """
    kind = docs.schema[key].dataType
    schema = StructType([
        *StructType.fromDDL("shard int, shard_start long, width int, packed binary, offsets array<long>"),
        StructField("keys", ArrayType(kind)), StructField("first_key", kind), StructField("last_key", kind),
    ])
    types = [(f.name, to_arrow_type(f.dataType)) for f in schema]

    def run(batches):
        encoder, start = WordEncoder.of(tokenizer), 0
        width = max(encoder.vocabulary - 1, end_id, 1).bit_length()
        for part in slices(batches, "_text"):
            ids, at = encoder.encode(part["_text"].to_pylist(), end_id)
            keys = part["_key"].to_pylist()
            row = {
                "shard": TaskContext.get().partitionId(), "shard_start": start, "width": width, "packed": pack_ids(ids, width),
                "offsets": at, "keys": keys, "first_key": keys[0], "last_key": keys[-1],
            }
            start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in types], [name for name, _ in types])

    # The text is shuffled, not its ids: finding the ranges then never runs the tokenizer.
    # A key that many rows share is split by their texts, and repeated rows by the partition they come from.
    split = {"_hash": F.xxhash64(text), "_from": F.spark_partition_id()}
    ordered = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), *[column.alias(name) for name, column in split.items()])
    ordered = ordered.repartitionByRange("_key", *split).sortWithinPartitions("_key", *split).drop(*split)
    ordered.mapInArrow(run, schema).write.mode("errorifexists").parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every stored document: key, start (ids of all documents before it), n_tokens, and ids
    as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(path)
    # One row per file written, whatever the corpus.
    shards = blocks.groupBy("shard").agg(
        F.min_by("first_key", "shard_start").alias("_first"), F.sum(F.element_at("offsets", -1)).alias("_ids")
    )
    before = Window.orderBy(F.col("_first").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    placed = blocks.join(F.broadcast(shards), "shard").select(
        "keys", "offsets", "width", "packed", (F.col("_before") + F.col("shard_start")).alias("start")
    )
    kind = blocks.schema["keys"].dataType.elementType
    schema = StructType([StructField(key, kind), *StructType.fromDDL("start long, n_tokens long, ids binary")])

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row] for name in batch.schema.names}
                at = np.array(block["offsets"].as_py())
                ids = unpack_ids(block["packed"].as_buffer(), block["width"].as_py(), 0, int(at[-1]))
                data = pa.py_buffer(np.ascontiguousarray(ids))
                values = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32)), data])
                yield pa.RecordBatch.from_arrays(
                    [block["keys"].values, pa.array(at[:-1] + block["start"].as_py()), pa.array(np.diff(at)), values], schema.names
                )

    return placed.mapInArrow(run, schema)


def read_document(spark: SparkSession, path: str, key) -> np.ndarray | None:
    """Ids of one document: reads its block alone, and of that only its own ids."""
    # A block that begins with NULL keys has no first one to go by.
    begins = F.col("first_key").isNull() | (F.col("first_key") <= key)
    found = spark.read.parquet(path).where(begins & (F.col("last_key") >= key) & F.array_contains("keys", key))
    row = found.first()
    if row is None:
        return None
    n = row["keys"].index(key)
    first = row["offsets"][n]
    return unpack_ids(row["packed"], row["width"], first, row["offsets"][n + 1] - first)
