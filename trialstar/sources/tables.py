"""Table stores on plain Parquet: the staging store, versioned tables and the snapshot.

Parquet has no transactions, so each store makes its writes safe by layout:

* staging tables are partitioned by ``batch_id`` and written with dynamic
  partition overwrite, so a retried batch replaces exactly its own rows; the
  load log is written last and readers only see batches it marks complete;
* upserted tables are a full image and the changes since, each a folder marked complete
  with a ``_COMMITTED`` file; readers merge what is marked, so a job that
  dies mid-write leaves the previous version in place;
* the snapshot is partitioned by date key; a date is written with dynamic
  partition overwrite and then marked committed, so a retried date replaces
  its partial files and readers see committed dates only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialstar.operators.dedup import latest_wins
from trialstar.operators.incremental import keyed_upsert
from trialstar.sources import schemas, storage
from trialstar.sources.staging import COMMITTED, read_batches, read_staging, staging_table_name

COMMIT_MARKER = "_COMMITTED"
RUNNING = "RUNNING"
FAILED = "FAILED"


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, column: str, path: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing the partitions that it has rows of."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def overwrite_partition(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` as all that ``path`` holds of one batch, even when there are none."""
    rows.drop("batch_id").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class StagingStore:
    """The nine staging tables, partitioned by ``batch_id``, and their load log.

    ``base`` optionally names a read-only warehouse whose staging tables and
    load log hold earlier loads: readers see both, writers add to this store
    only (new batches land here, the history stays where it is).
    """

    def __init__(self, spark: SparkSession, root: str, base=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{staging_table_name(name)}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/load_batches"

    def write(self, name: str, rows: DataFrame | None) -> None:
        """Write rows (carrying ``batch_id``) of one table, replacing only their batches.

        The table folder is created even when there are no rows, so that it
        reads back as a typed, empty table.
        """
        schema = schemas.staged(schemas.STAGING[name])
        path = self.path(name)
        storage.mkdirs(self.spark, path)
        if rows is None:
            return
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        overwrite_partitions(typed, "batch_id", path)

    def write_batch(self, tables: Mapping[str, DataFrame | None], batch_id: int) -> None:
        """Write one batch of all nine tables, entities before links.

        A table without rows in this batch loses what an earlier attempt wrote.
        """
        for name in schemas.STAGING:
            schema = schemas.staged(schemas.STAGING[name])
            df = tables.get(name)
            rows = _empty(self.spark, schema) if df is None else df.withColumn("batch_id", F.lit(batch_id))
            typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            overwrite_partition(typed, self.path(name), batch_id)

    def own(self, name: str) -> DataFrame:
        """The rows this store holds itself (no base layer)."""
        path = self.path(name)
        if not storage.exists(self.spark, path):
            return _empty(self.spark, schemas.staged(schemas.STAGING[name]))
        return read_staging(self.spark, path, name)

    def read(self, name: str) -> DataFrame:
        """This store's rows and the base's, but for the batches that this store logged again."""
        df = self.own(name)
        if self.base is None:
            return df
        older = self.base.staging_table(name)
        if storage.exists(self.spark, self.log_path):
            again = read_batches(self.spark, self.log_path).select("batch_id")
            older = older.join(F.broadcast(again), "batch_id", "left_anti").select(*df.columns)
        return older.unionByName(df)

    def record(self, batch_id: int, source_folder: str, started_at: datetime,
               finished_at: datetime | None, status: str, attempts: int = 1) -> None:
        """Write (or replace) the load-log row of one batch."""
        self.record_all([(batch_id, source_folder, started_at, finished_at, status, attempts)])

    def record_all(self, rows: Sequence[tuple]) -> None:
        """Write (or replace) the load-log rows of several batches."""
        overwrite_partitions(self.spark.createDataFrame(rows, schemas.LOAD_BATCHES), "batch_id", self.log_path)

    def batches(self) -> DataFrame:
        cols = schemas.LOAD_BATCHES.fieldNames()
        if storage.exists(self.spark, self.log_path):
            own = read_batches(self.spark, self.log_path).select(*cols)
        else:
            own = _empty(self.spark, schemas.LOAD_BATCHES)
        if self.base is None:
            return own
        # A batch this store logged again (a retry) hides the base row.
        older = self.base.batches().select(*cols).join(own.select("batch_id"), "batch_id",
                                                      "left_anti")
        return older.unionByName(own)

    def attempts(self, batch_id: int) -> int:
        """How often the batch was started before (0 for a new batch)."""
        row = self.batches().where(F.col("batch_id") == batch_id).agg(F.max("attempts")).first()
        return int(row[0] or 0)

    def _committed_stamps(self, excluding: int | None) -> DataFrame:
        from trialstar.sources.staging import committed

        stamps = None
        for name in schemas.STAGING:
            rows = committed(self.read(name).select("batch_id", "etl_created_at"), self.batches())
            if excluding is not None:
                rows = rows.where(F.col("batch_id") != excluding)
            part = rows.select("etl_created_at")
            stamps = part if stamps is None else stamps.unionByName(part)
        return stamps

    def last_load_time(self, excluding: int | None = None) -> datetime | None:
        """The latest load stamp of any committed batch (other than ``excluding``).

        One timestamp column per table is read, and the nine scans run as one
        job.
        """
        return self._committed_stamps(excluding).agg(F.max("etl_created_at")).first()[0]

    def loaded_at_or_after(self, ts: datetime, excluding: int | None = None) -> bool:
        """Whether a committed batch (other than ``excluding``) is stamped at or after ``ts``.

        The comparison runs in Spark, so time zones are those of the stamps.
        """
        late = self._committed_stamps(excluding).agg(
            F.max(F.col("etl_created_at") >= F.lit(ts).cast("timestamp"))).first()[0]
        return bool(late)

    def staging(self):
        """The store as a model run reads it: all nine tables and the load log."""
        from trialstar.plans.marts import Staging

        return Staging({n: self.read(n) for n in schemas.STAGING}, self.batches())

    def batch_counts(self, batch_id: int, names: Sequence[str] | None = None) -> DataFrame:
        """Rows stored per table for one batch, 0 for a table with none.

        Each table is read with a partition filter on ``batch_id``, so only
        that batch's folder is listed and scanned.
        """
        parts = []
        for name in names or schemas.STAGING:
            counted = (self.own(name).where(F.col("batch_id") == batch_id)
                       .agg(F.count(F.lit(1)).alias("rows_loaded")))
            parts.append(counted.select(F.lit(name).alias("table_name"),
                                        F.lit(batch_id).cast("bigint").alias("batch_id"),
                                        "rows_loaded"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


@dataclass(frozen=True)
class Part:
    """A committed folder of a versioned table; ``key`` holds the key columns of a change, none for a full image."""

    version: int
    key: tuple[str, ...]

    @property
    def folder(self) -> str:
        return f"{'changes' if self.key else 'full'}={self.version:08d}"


class VersionedTable:
    """A table kept as a full image and the keyed changes since; readers merge them by key.

    An upsert writes its delta only.  Once the changes take more than ``compact_share`` of
    the image's size, the merged table is written as the next image, so the rows
    written over time stay in proportion to the rows changed, and readers never merge more than that share.
    Nothing is deleted: older versions stay readable.
    """

    def __init__(self, spark: SparkSession, root: str, compact_share: float = 0.25):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_share = compact_share

    def _committed(self) -> list[Part]:
        found = []
        for folder, marker in storage.glob_files(self.spark, f"{self.root}/*=*/{COMMIT_MARKER}*"):
            key = marker[len(COMMIT_MARKER) + 1:]
            found.append(Part(int(folder.split("=")[1]), tuple(unquote(k) for k in key.split(",")) if key else ()))
        return found

    def versions(self) -> list[int]:
        """Committed version numbers."""
        return sorted({p.version for p in self._committed()})

    def parts(self, version: int | None = None) -> list[Part]:
        """What the given version (or the newest) is made of: an image and the changes after it, in order."""
        known = [p for p in self._committed() if version is None or p.version <= version]
        image = max((p.version for p in known if not p.key), default=0)
        return sorted((p for p in known if p.version > image or p == Part(image, ())), key=lambda p: p.version)

    def _read_part(self, part: Part) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{part.folder}")

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version`` (or the newest); None when nothing was written until then.

        Only the changes are grouped by key; the image loses their keys in an anti-join.
        """
        parts = self.parts(version)
        if not parts:
            return None
        table, changes = self._read_part(parts[0]), parts[1:]
        if len(changes) == 1:
            return keyed_upsert(table, self._read_part(changes[0]), changes[0].key)
        while changes:
            # Changes under one key are merged among themselves first.
            same = list(takewhile(lambda p: p.key == changes[0].key, changes))
            rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                          (self._read_part(p).withColumn("_version", F.lit(p.version)) for p in same))
            newest = latest_wins(rows, same[0].key, ["_version"], [c for c in rows.columns if c != "_version"])
            table, changes = keyed_upsert(table, newest, same[0].key), changes[len(same):]
        return table

    def read_before(self, version: int) -> DataFrame | None:
        """The table before ``version`` (None when there was none)."""
        return self.read(version - 1)

    def greatest(self, column: str) -> datetime | None:
        """The greatest value of a column that only grows, such as a load time, without merging."""
        parts = [self._read_part(p).select(column) for p in self.parts()]
        return reduce(DataFrame.unionByName, parts).agg(F.max(column)).first()[0] if parts else None

    def _commit(self, df: DataFrame, part: Part) -> None:
        path = f"{self.root}/{part.folder}"
        df.write.mode("overwrite").parquet(path)
        key = "".join(f",{quote(k, safe='')}" for k in part.key)
        storage.touch(self.spark, f"{path}/{COMMIT_MARKER}{key}")

    def _next(self) -> int:
        return max(self.versions(), default=0) + 1

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the whole table, as the next version or the given one.

        Writing a given version again (a retried step) replaces that folder.
        """
        self._commit(df, Part(version or self._next(), ()))

    def upsert(self, delta: DataFrame, key: str | Sequence[str],
               version: int | None = None) -> DataFrame:
        """Merge ``delta`` (one row per key) into the table as a new version and read it back.

        Delta keys replace stored rows, other rows stay, nothing is deleted;
        new delta columns are added (NULL in kept rows).  With ``version`` given, a
        retried step replaces its own changes.
        """
        version = version or self._next()
        before = self.read(version - 1)
        if before is None or Part(version, ()) in self._committed():
            self.write(keyed_upsert(before, delta, key), version)
            return self.read()
        self._commit(delta, Part(version, (key,) if isinstance(key, str) else tuple(key)))
        image, *changes = self.parts(version)
        size = [storage.size_bytes(self.spark, f"{self.root}/{p.folder}") for p in (image, *changes)]
        if sum(size[1:]) > self.compact_share * size[0]:
            self.write(self.read(version), version)
        return self.read()


class SnapshotStore:
    """Periodic snapshots partitioned by ``snapshot_date_key``; a date is added once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _marks(self) -> str:
        return f"{self.root}/_committed"

    def date_keys(self) -> list[int]:
        """Committed date keys, from their marker files (no data is read)."""
        return sorted(int(n) for n in storage.list_files(self.spark, self._marks) if n.isdigit())

    def max_date_key(self) -> int | None:
        keys = self.date_keys()
        return keys[-1] if keys else None

    def accepts(self, date_key: int) -> bool:
        """A date is added only to an empty store or when later than every stored one."""
        mark = self.max_date_key()
        return mark is None or date_key > mark

    def write_date(self, rows: DataFrame, date_key: int) -> None:
        """Write one date's rows (replacing a partial earlier attempt) and commit the date."""
        overwrite_partitions(rows.where(F.col("snapshot_date_key") == date_key),
                              "snapshot_date_key", self.root)
        storage.touch(self.spark, f"{self._marks}/{date_key}")

    def append(self, rows: DataFrame, date_key: int) -> bool:
        """Add the rows of ``date_key`` if the store accepts that date; tell whether it did."""
        if not self.accepts(date_key):
            return False
        self.write_date(rows, date_key)
        return True

    def read(self) -> DataFrame:
        keys = self.date_keys()
        if not keys:
            return _empty(self.spark, schemas.SNAPSHOT)
        df = self.spark.read.schema(schemas.SNAPSHOT).parquet(self.root)
        # The committed dates are one per snapshot day: a short list, filtered
        # on the partition column so uncommitted folders are never listed.
        return df.where(F.col("snapshot_date_key").isin(keys)).select(
            *schemas.SNAPSHOT.fieldNames())

    def read_date(self, date_key: int) -> DataFrame:
        return self.read().where(F.col("snapshot_date_key") == date_key)


class MartStore:
    """The marts of one warehouse: five dimensions, four facts and the snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    @property
    def snapshot(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/fact_study_snapshot")

    def read(self, name: str) -> DataFrame | None:
        return self.table(name).read()


__all__ = ["COMMITTED", "FAILED", "RUNNING", "MartStore", "SnapshotStore", "StagingStore",
           "VersionedTable"]
