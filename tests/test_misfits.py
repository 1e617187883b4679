"""Values that do not fit the declared types, in small records made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trialstar.jobs import records
from trialstar.sources import storage
from trialstar.sources.conform import misfit_fields
from trialstar.sources.warehouse import Warehouse

DECLARED = "s struct<n: bigint, m: bigint, b: boolean, t: string, l: array<struct<name: string, k: bigint>>>"
OTHER = "id int, s struct<n: double, m: string, b: string, t: bigint, l: array<string>>"


def test_fields_that_lose_their_value(spark):
    rows = [
        ((120.0, "12", "TRUE", 5, []), []), ((None, None, None, None, [None]), []), ((-0.0, "-7", "0", 0, None), []),
        ((7.5, "1,200", "yes", 5, ["x"]), ["n", "m", "b", "l"]), ((2.0**63, "", " true", 1, []), ["n", "m", "b"]),
        ((-(2.0**63), "99999999999999999999", "1", 1, []), ["m"]),
    ]
    table = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(rows)], OTHER)
    target = spark.createDataFrame([], DECLARED).schema["s"].dataType
    got = table.select("id", misfit_fields(F.col("s"), table.schema["s"].dataType, target)).collect()
    assert {r[0]: r[1] for r in got} == {i: want for i, (_, want) in enumerate(rows)}


def test_every_record_is_landed_or_kept_apart(spark):
    root, out = data_dir("sf0.01"), storage.new_work_dir(spark, "misfits")
    found = records.shard_misfits(spark, root, out)
    assert found.count() == found.dropDuplicates(["source_table", "run_id", "page_no", "pos", "field"]).count() > 0
    tables = ("shards_a", "shards_b", "shards_c")
    apart = sum(spark.read.parquet(f"{out}/quarantine/{t}").count() for t in tables)
    landed = spark.read.parquet(f"{out}/landed").count()
    assert landed + apart == sum(Warehouse(spark, root).table(t).count() for t in tables)
