"""Writing jobs: the staging load, the daily run and the snapshot store."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from trialstar.jobs import loads
from trialstar.plans import normalize, replay
from trialstar.sources import schemas, storage
from trialstar.sources.tables import SnapshotStore, StagingStore
from trialstar.sources.warehouse import Warehouse

DAY = date(2025, 10, 31)
RUN_TS = datetime(2025, 11, 1, 6, 0, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_equals_normalize_of_the_day_and_reruns_replace(spark, scale):
    wh = Warehouse(spark, data_dir(scale))
    folder = storage.new_work_dir(spark, "test-load")
    first = spark_rows(loads.transform_and_load(spark, data_dir(scale), DAY, 7, RUN_TS, out=folder))
    again = spark_rows(loads.transform_and_load(spark, data_dir(scale), DAY, 7, RUN_TS, out=folder))
    assert first == again
    assert len(first) == 9
    store = StagingStore(spark, folder)
    day_pages = wh.registry().where(F.col("ingest_date") == F.lit(DAY))
    for name, build in normalize.BUILDERS.items():
        stored = store.own(name).where(F.col("batch_id") == 7).drop("batch_id")
        assert spark_rows(stored) == spark_rows(build(day_pages, RUN_TS)), name
    log = store.batches().where(F.col("batch_id") == 7).collect()
    assert [(r["status"], r["attempts"]) for r in log] == [("SUCCESS", 2)]


def test_empty_table_is_created_typed(spark):
    folder = storage.new_work_dir(spark, "test-empty")
    store = StagingStore(spark, folder)
    store.write("sites", None)
    df = store.own("sites")
    assert df.count() == 0
    assert df.schema == schemas.staged(schemas.STAGING["sites"])


def test_daily_run_needs_a_stage(spark):
    with pytest.raises(ValueError):
        loads.daily_etl_run(spark, "/nonexistent", stages=[])
    with pytest.raises(ValueError):
        loads.daily_etl_run(spark, "/nonexistent", stages=["unknown"])


def test_daily_run_orders_stages_and_commits_before_model(spark):
    root = data_dir("sf0.01")
    out = loads.daily_etl_run(spark, root, stages=["model", "load", "extract"])
    got = [(r["stage"], r["rows_out"]) for r in out.collect()]
    assert [s for s, _ in got] == ["extract", "load", "model"]
    day_rows = Warehouse(spark, root).registry().where(F.col("ingest_date") == F.lit(DAY)).count()
    assert got[0][1] == day_rows
    assert got[2][1] > 0


def test_snapshot_store_adds_only_later_dates(spark):
    store = SnapshotStore(spark, storage.new_work_dir(spark, "test-snap") + "/snap")
    rows = spark.createDataFrame([("k", 20251001, "s")], "snapshot_key STRING, snapshot_date_key INT, study_key STRING")
    assert store.accepts(20251001)
    assert store.append(rows, 20251001)
    assert not store.append(rows, 20251001)
    assert not store.append(rows.withColumn("snapshot_date_key", F.lit(20250930)), 20250930)
    assert store.date_keys() == [20251001]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compaction_keeps_every_row_of_the_day(spark, scale):
    root = data_dir(scale)
    got = loads.compact_shards(spark, root, DAY)
    want = Warehouse(spark, root).registry().where(F.col("ingest_date") == F.lit(DAY))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_command_line_daily_run(spark, capsys):
    from trialstar import cli

    out = storage.new_work_dir(spark, "cli")
    cli.main(["daily", "--root", data_dir("sf0.01"), "--out", out, "--day", "2025-10-31",
              "--batch-id", "9", "--stages", "load", "--run-ts", "2025-11-01T06:00:00"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 1 and lines[0].startswith("load\t")
    assert int(lines[0].split("\t")[1]) > 0


def test_a_load_stamped_before_committed_loads_is_refused(spark):
    early = datetime(2025, 10, 1, 6, 0, tzinfo=timezone.utc)
    with pytest.raises(ValueError):
        loads.transform_and_load(spark, data_dir("sf0.01"), DAY, 8, early,
                                 out=storage.new_work_dir(spark, "early"))


def test_a_stopped_replay_goes_on_and_gives_the_same_warehouse(spark, monkeypatch):
    root, out = data_dir("sf0.001"), storage.new_work_dir(spark, "replay")
    monkeypatch.setattr(replay, "DAYS_AT_ONCE", 15)
    load, loaded = replay.load_days, []

    def stopped(pages, days, store, quarantine):
        loaded.append(days)
        if len(loaded) == 3:
            store.record_all([(replay.batch_of(d), "", RUN_TS, None, "RUNNING", 1) for d in days])
            raise RuntimeError("stopped midway")
        load(pages, days, store, quarantine)

    monkeypatch.setattr(replay, "load_days", stopped)
    with pytest.raises(RuntimeError, match="stopped midway"):
        loads.replay_landed_days(spark, root, out)
    first = spark_rows(loads.replay_landed_days(spark, root, out))
    assert loaded[3] == loaded[2] and len({d for days in loaded for d in days}) == sum(map(len, loaded)) - len(loaded[2])
    assert first == spark_rows(loads.replay_landed_days(spark, root, out)) and first
    monkeypatch.undo()
    assert first == spark_rows(loads.replay_landed_days(spark, root))


def test_a_second_repair_finds_only_what_could_not_be_restored(spark):
    root, out = data_dir("sf0.01"), storage.new_work_dir(spark, "repair")
    first = loads.restore_missing_parents(spark, root, 11, RUN_TS, out).collect()
    again = loads.restore_missing_parents(spark, root, 12, RUN_TS + timedelta(days=1), out).collect()
    lost = {(r.entity, r.entity_key) for r in first if not r.is_restored}
    assert len(first) > len(lost) and {(r.entity, r.entity_key) for r in again} == lost
