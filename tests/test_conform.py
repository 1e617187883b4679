"""Shards with drifting schemas read into one declared schema."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from trialstar.sources import storage
from trialstar.sources.conform import read_conformed, shard_groups
from trialstar.sources.schemas import REGISTRY_PAGES
from tests.conftest import data_dir
from trialstar.sources.warehouse import Warehouse

DECLARED = "id STRING, n BIGINT, items ARRAY<STRUCT<name: STRING, cls: STRING>>, info STRUCT<a: BIGINT, b: STRING>"


def test_drifted_shards_conform(spark):
    root = storage.new_work_dir(spark, "drift")
    # Made-up shards: one written by Spark in the declared types, one by another tool with a
    # count as DOUBLE, a list that was empty everywhere typed as a list of nulls, no struct
    # column and an extra column.
    spark.createDataFrame([("a1", 5, [("x", "y"), None], (1, "q")), ("a2", None, None, None)],
                          DECLARED).coalesce(1).write.parquet(f"{root}/ingest_date=2025-10-01")
    other = pa.table({"id": ["b1", "b2", None], "n": [120.0, 7.5, None],
                      "items": pa.array([[], [], None], type=pa.list_(pa.null())),
                      "extra": [1, 2, 3]})
    local = root.replace("file:", "")
    os.makedirs(f"{local}/ingest_date=2025-10-02", exist_ok=True)
    pq.write_table(other, f"{local}/ingest_date=2025-10-02/part-b.parquet")
    assert len(shard_groups(spark, root)) == 2
    schema = spark.createDataFrame([], DECLARED).schema
    out = read_conformed(spark, root, schema)
    assert out.schema == schema
    rows = sorted((tuple(r) for r in out.drop("ingest_date").collect()), key=str)
    assert rows == sorted([("a1", 5, [("x", "y"), None], (1, "q")), ("a2", None, None, None),
                           ("b1", 120, [], None), ("b2", None, [], None), (None, None, None, None)],
                          key=str)


def test_a_single_schema_reads_back_unchanged(spark):
    landed = Warehouse(spark, data_dir("odd")).registry()
    root = storage.new_work_dir(spark, "one-schema")
    landed.repartition(3).write.parquet(root)
    out = read_conformed(spark, root, REGISTRY_PAGES)
    assert out.count() == landed.count()
    assert out.exceptAll(landed).count() == 0 and landed.exceptAll(out).count() == 0


def test_the_landed_table_conforms_to_itself(spark):
    from trialstar.jobs import records

    root = data_dir("sf0.01")
    out = records.conform_shards(spark, root)
    landed = Warehouse(spark, root).registry()
    assert out.exceptAll(landed).count() == 0 and landed.exceptAll(out).count() == 0
