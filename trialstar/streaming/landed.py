"""Streaming jobs over the landed shards.

Both jobs read the landed table as a stream of files, keep their running
state in Spark's state store (checkpointed, so a restarted query resumes
where it stopped) and hand each micro-batch's changed groups to a sink that
is safe to replay: a micro-batch written again replaces its own output.

* Ingest counts keep one state row per (ingest date, status, study) with its
  record count.  Each micro-batch appends the groups it changed to a change
  log partitioned by micro-batch id; the counts are read by taking each
  group's latest count and summing per (ingest date, status).  Late rows of
  an earlier day simply update that day's groups.
* Latest versions keep one state row per study: its best version so far,
  its record count and its set of update dates.  Each micro-batch's changed
  studies are merged by ``nct_id`` into a versioned target table; the state
  already holds the whole history of a study, so the merge is a replace and
  a late, older version never wins over a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.plans.records import record_versions
from trialstar.sources.pages import ANY_AGE
from trialstar.sources.registry import valid_records
from trialstar.sources.schemas import REGISTRY_PAGES
from trialstar.sources.tables import VersionedTable

BATCH_COLUMN = "micro_batch"
STATUS_PATH = "statusModule.overallStatus"


def stream_landed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """The landed shards under ``path`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(REGISTRY_PAGES).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- ingest counts

def study_day_counts(landed: DataFrame) -> DataFrame:
    """Running record count per (ingest date, status, study) over valid landed rows."""
    rows = valid_records(landed, {"overall_status": STATUS_PATH})
    return rows.groupBy("ingest_date", "overall_status", "nct_id").agg(
        F.count(F.lit(1)).alias("n_records"))


def run_ingest_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet seen, updating the counts' change log, then stop."""

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(out))

    counts = study_day_counts(stream_landed(spark, source, max_files_per_trigger))
    _run(counts.writeStream.outputMode("update").foreachBatch(write_changes), checkpoint)


def ingest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per (ingest date, status): landed records and distinct studies, from the change log.

    Counts only grow, so a group's latest count is its greatest one.
    """
    changes = spark.read.parquet(out)
    latest = changes.groupBy("ingest_date", "overall_status", "nct_id").agg(
        F.max("n_records").alias("n_records"))
    return latest.groupBy("ingest_date", "overall_status").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_studies"))


# ---------------------------------------------------------------- latest versions

def study_state(landed: DataFrame) -> DataFrame:
    """Per study: the best version so far, records landed and distinct update dates."""
    versions = record_versions(landed)
    rank = F.struct("last_update_date", "fetched_at", "page_no", "pos", "overall_status")
    return versions.groupBy("nct_id").agg(
        F.max(rank).alias("w"),
        F.count(F.lit(1)).alias("n_records"),
        F.size(F.collect_set("last_update_date")).cast("bigint").alias("n_dates"),
    ).select("nct_id", F.col("w.overall_status").alias("overall_status"),
             F.col("w.last_update_date").alias("last_update_date"),
             F.col("w.fetched_at").alias("fetched_at"), "n_records", "n_dates")


def run_latest_versions(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Merge every unseen landed file's studies into the target by ``nct_id``, then stop.

    Micro-batch ``n`` writes target version ``n + 1`` from the newest version
    before it, so a replayed micro-batch rewrites the same version.
    """
    table = VersionedTable(spark, target)

    def merge(changed: DataFrame, batch_id: int) -> None:
        table.upsert(changed, "nct_id", version=batch_id + 1)

    state = study_state(stream_landed(spark, source, max_files_per_trigger))
    _run(state.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def latest_versions(spark: SparkSession, target: str) -> DataFrame:
    """The target table's newest committed version."""
    df = VersionedTable(spark, target).read()
    return df.select("nct_id", "overall_status", "last_update_date", "fetched_at", "n_records",
                     "n_dates")
