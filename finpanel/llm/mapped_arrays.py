"""Number tables that every task of a machine reads from one file, mapped into memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from finpanel.session import scratch_dir


def share(spark: SparkSession, arrays: Sequence[np.ndarray], label: str) -> str:
    """The name under which tasks find ``arrays``, as 32-bit numbers.

    The file lies under the shared checkpoint folder, from where Spark brings it to
    each executor, also to one that starts later.
    """
    sizes = np.array([len(arrays), *map(len, arrays)], np.int32)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir(spark, label))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(b"".join(x.astype(np.int32).tobytes() for x in (sizes, *arrays)))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def mapped(name: str) -> list[np.ndarray]:
    """The arrays shared as ``name``; only the parts that are used get read."""
    table = np.memmap(SparkFiles.get(name), np.int32, "r")
    count = table[0]
    return np.split(table[count + 1:], np.cumsum(table[1:count + 1])[:-1])
