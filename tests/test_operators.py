"""Generic operators and table stores on small rows built here, odd rows included."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from trialstar.operators.dedup import first_wins, latest_wins
from trialstar.operators.incremental import incremental_filter, keyed_upsert
from trialstar.sources import storage
from trialstar.sources.tables import VersionedTable

T1, T2, T3 = datetime(2025, 10, 1), datetime(2025, 10, 2), datetime(2025, 10, 3)


def _brute_upsert(target, delta, keys):
    seen = {tuple(r[k] for k in keys) for r in delta}
    return [r for r in target if tuple(r[k] for k in keys) not in seen] + list(delta)


def test_upsert_replaces_keys_keeps_others_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("a", 1, T1), ("b", 2, T1), (None, 3, T1), ("c", None, T1)],
        "k STRING, v INT, ts TIMESTAMP")
    delta = spark.createDataFrame([("b", 20, T2), (None, 30, T2), ("d", 40, T2)],
                                  "k STRING, v INT, ts TIMESTAMP")
    once = keyed_upsert(target, delta, "k")
    twice = keyed_upsert(once, delta, "k")
    want = _brute_upsert([r.asDict() for r in target.collect()],
                         [r.asDict() for r in delta.collect()], ["k"])
    assert spark_rows(once) == spark_rows(spark.createDataFrame(want, target.schema))
    assert spark_rows(twice) == spark_rows(once)


def test_upsert_adds_columns_and_keeps_target_types(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v INT")
    delta = spark.createDataFrame([("b", 20, 7)], "k STRING, v BIGINT, extra BIGINT")
    out = keyed_upsert(target, delta, "k")
    assert dict(out.dtypes) == {"k": "string", "v": "int", "extra": "bigint"}
    assert sorted(map(tuple, out.collect())) == [("a", 1, None), ("b", 20, 7)]


def test_upsert_on_composite_keys(spark):
    target = spark.createDataFrame([("x", None, 1), ("x", "p", 2)], "a STRING, b STRING, v INT")
    delta = spark.createDataFrame([("x", None, 10)], "a STRING, b STRING, v INT")
    out = keyed_upsert(target, delta, ["a", "b"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("x", None, 10), ("x", "p", 2)],
                                                                key=str)


def test_latest_and_first_wins_take_whole_rows(spark):
    rows = spark.createDataFrame(
        [("k", T1, 1, "old", 5), ("k", T2, 1, None, None), ("k", T2, 2, "new", 7),
         ("k", T2, 2, "new", 7), ("j", T3, 1, "only", None)],
        "key STRING, ts TIMESTAMP, batch INT, name STRING, n INT")
    latest = latest_wins(rows, ["key"], ["ts", "batch"], ["key", "name", "n"])
    assert sorted(map(tuple, latest.collect())) == [("j", "only", None), ("k", "new", 7)]
    first = first_wins(rows, ["key"], ["ts", "batch"], ["key", "name", "n"])
    assert sorted(map(tuple, first.collect())) == [("j", "only", None), ("k", "old", 5)]


@pytest.mark.parametrize("mark,expected", [(None, 3), (T1, 2), (T3, 0)])
def test_incremental_filter_is_strictly_after_the_mark(spark, mark, expected):
    rows = spark.createDataFrame([(T1,), (T2,), (T3,)], "etl_created_at TIMESTAMP")
    assert incremental_filter(rows, mark).count() == expected


def test_versioned_table_retry_replaces_its_version(spark):
    table = VersionedTable(spark, storage.new_work_dir(spark, "versions"))
    assert table.read() is None
    table.write(spark.createDataFrame([("a", 1)], "k STRING, v INT"))
    table.upsert(spark.createDataFrame([("b", 2)], "k STRING, v INT"), "k", version=2)
    again = table.upsert(spark.createDataFrame([("b", 2)], "k STRING, v INT"), "k", version=2)
    assert table.versions() == [1, 2]
    assert sorted(map(tuple, again.collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, table.read_before(2).collect())) == [("a", 1)]


def test_an_upsert_writes_its_changes_only(spark):
    table = VersionedTable(spark, storage.new_work_dir(spark, "versions"))
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit(0).alias("v"))
    table.write(rows)
    size = lambda: storage.size_bytes(spark, table.root)
    whole, few = size(), rows.where("substr(k, 1, 2) = '00'")
    expected = 0
    for version in range(1, 5):
        table.upsert(few.withColumn("v", F.lit(version)), "k")
        assert len(table.parts()) == version + 1
        assert size() < whole * (1 + 0.01 * version)
        changed = table.read().where("v != 0")
        expected = expected or changed.count()
        assert changed.where(f"v = {version}").count() == changed.count() == expected > 0
    assert table.read().count() == 200_000 and table.greatest("v") == 4
    many = rows.where("substr(k, 1, 1) < '8'").select("k", F.lit(9).alias("v"), F.lit("new").alias("note"))
    merged = table.upsert(many, "k")
    assert len(table.parts()) == 1 and merged.count() == 200_000
    assert merged.where("note is null").agg(F.max("v")).first()[0] == 0
    assert table.read(2).where("v = 1").count() == expected
    again = table.upsert(many.withColumn("v", F.lit(8)), "k", version=6)
    assert again.where("v = 8").count() == many.count() and again.where("v = 9").count() == 0


def test_changes_under_several_keys_and_null_keys(spark):
    table = VersionedTable(spark, storage.new_work_dir(spark, "versions"), compact_share=1e9)
    frame = lambda *rows: spark.createDataFrame(rows, "a STRING, `b,c` INT, v INT")
    table.write(frame(("x", 1, 0), ("x", None, 0), (None, 2, 0)))
    table.upsert(frame(("x", None, 1), ("y", 1, 1)), ["a", "b,c"])
    table.upsert(frame(("x", None, 2)), ["a", "b,c"])
    got = table.upsert(frame((None, 3, 3)), "a")
    assert len(table.parts()) == 4
    assert {tuple(r) for r in got.collect()} == {("x", 1, 0), ("x", None, 2), ("y", 1, 1), (None, 3, 3)}
