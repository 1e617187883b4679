"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialstar.sources import storage

#: Rows of text that a Python task holds as Python objects at once.
TEXT_ROWS = 512


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later jobs read the files, so a lost executor never makes them repeat or
    change what was computed here.
    """
    spark = df.sparkSession
    path = storage.new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, keys: list[str], most: int, total: int) -> DataFrame:
    """At most ``most`` of the ``total`` rows, those whose keys have the smallest hashes.

    Rows that cannot be among them are left out first, so that what one task
    sorts does not grow with the number of partitions.
    """
    order = F.xxhash64(*keys)
    if total > 2 * most:
        df = df.where(order < int(-2**63 + 2**64 * 1.5 * most / total))
    return df.orderBy(order, *keys).limit(most)


def slices(batches: Iterator[pa.RecordBatch], rows: int = TEXT_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns that the DDL text ``more`` lists."""
    return StructType([*df.schema, *StructType.fromDDL(more)])
