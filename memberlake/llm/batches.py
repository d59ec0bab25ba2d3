"""The size of the batches that Python workers get."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 16 << 20) -> Iterator[None]:
    """Within this block, jobs send their workers at most ``size`` bytes of rows at a time,
    or fewer if the session or an outer block says so.

    A worker holds a whole batch, and ten thousand long texts would not fit. Only jobs that run
    within the block are affected, so results have to be written there.
    """
    before = spark.conf.get(_BYTES)
    limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(_BYTES, min(size, limit) if limit > 0 else size)
    try:
        yield
    finally:
        spark.conf.set(_BYTES, before)
