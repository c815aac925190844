"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept. Stages pass
their documents on as Parquet in the shared work folder, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.llm import queries
from carelens.session import checkpointed

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("quality", queries.drop_poor),
    ("near_duplicates", queries.drop_near_duplicates),
    ("decontamination", queries.drop_contaminated),
    ("packing", queries.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir), name)
    return docs
