"""A warehouse folder: the landed shards, the staging tables and the load log.

Tables are found by name under one root, either as ``<name>.parquet`` (a file
or a folder) or as a plain ``<name>`` folder, as the writers here produce.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialstar.sources import schemas, storage
from trialstar.sources.registry import read_registry
from trialstar.sources.staging import read_batches, read_staging, staging_table_name


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        candidate = f"{self.root}/{name}.parquet"
        if storage.exists(self.spark, candidate):
            return candidate
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.path("registry_pages"))

    def batches(self) -> DataFrame:
        return read_batches(self.spark, self.path("load_batches"))

    def staging_table(self, name: str) -> DataFrame:
        return read_staging(self.spark, self.path(staging_table_name(name)), name)

    @cached_property
    def staging(self):
        from trialstar.plans.marts import Staging

        return Staging({n: self.staging_table(n) for n in schemas.STAGING}, self.batches())
