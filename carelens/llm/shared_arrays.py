"""Large arrays that all workers read, without a copy in each.

The arrays are written to one file in the shared work folder. Spark hands that file
to every executor once, also to those that join later, and the workers of an
executor map the same file into memory.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from carelens.session import work_dir

CHUNK = 1 << 22


@dataclass(frozen=True)
class ArrayFile:
    """Name of a shared file, and the type, first byte and length of each array in it."""

    name: str
    arrays: dict[str, tuple[str, int, int]]


def share_arrays(spark: SparkSession, arrays: dict[str, np.ndarray], job: str) -> ArrayFile:
    """Write ``arrays`` to the shared folder and have Spark hand them to all executors."""
    name = f"{job}-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, job)}/{name}")
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out, at, layout = storage.create(path), 0, {}
    try:
        for key, values in arrays.items():
            data = np.ascontiguousarray(values).view(np.uint8)
            layout[key] = values.dtype.str, at, len(values)
            for first in range(0, len(data), CHUNK):
                out.write(bytearray(data[first : first + CHUNK]))
            gap = -len(data) % 8  # every array begins at a multiple of eight bytes
            out.write(bytearray(gap))
            at += len(data) + gap
        out.write(bytearray(8))  # a file can't be mapped if it is empty
    finally:
        out.close()
    spark.sparkContext.addFile(storage.makeQualified(path).toString())
    return ArrayFile(name, layout)


def read_arrays(path: str, file: ArrayFile) -> dict[str, np.ndarray]:
    """The arrays of a shared file, read from it only where they are used."""
    data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    return {
        key: data[at : at + length * np.dtype(kind).itemsize].view(kind) for key, (kind, at, length) in file.arrays.items()
    }
