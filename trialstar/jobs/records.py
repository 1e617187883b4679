"""Jobs over the landed registry records of a warehouse folder."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.jobs.params import RUN_TS
from trialstar.plans import amendments, normalize, profile, records
from trialstar.sources import registry, storage
from trialstar.sources.conform import conform_frame, misfit_fields
from trialstar.sources.schemas import REGISTRY_PAGES
from trialstar.sources.warehouse import Warehouse

SCAN_PATHS = {
    "nct_id": "identificationModule.nctId",
    "overall_status": "statusModule.overallStatus",
    "enrollment_count": "designModule.enrollmentInfo.count",
}


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).registry()


def valid_studies(spark: SparkSession, root: str) -> DataFrame:
    return normalize.valid_studies(_pages(spark, root))


def reject_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write the rejected landed rows to a quarantine table and return it."""
    out = quarantine or f"{storage.new_work_dir(spark, 'quarantine')}/rejected_records"
    normalize.reject_records(_pages(spark, root)).write.mode("overwrite") \
        .partitionBy("ingest_date").parquet(out)
    return spark.read.parquet(out).select("ingest_date", "run_id", "page_no", "pos", "reason")


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    return normalize.decode_summary(_pages(spark, root))


def scan_protocol(spark: SparkSession, root: str) -> DataFrame:
    return registry.scan_protocol(_pages(spark, root), SCAN_PATHS)


def normalize_studies(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_studies(_pages(spark, root), run_ts)


def normalize_sponsors(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_sponsors(_pages(spark, root), run_ts)


def normalize_study_sponsors(spark: SparkSession, root: str,
                             run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_study_sponsors(_pages(spark, root), run_ts)


def normalize_conditions(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_conditions(_pages(spark, root), run_ts)


def normalize_study_conditions(spark: SparkSession, root: str,
                               run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_study_conditions(_pages(spark, root), run_ts)


def normalize_interventions(spark: SparkSession, root: str,
                            run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_interventions(_pages(spark, root), run_ts)


def normalize_study_interventions(spark: SparkSession, root: str,
                                  run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_study_interventions(_pages(spark, root), run_ts)


def normalize_sites(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_sites(_pages(spark, root), run_ts)


def normalize_study_sites(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return normalize.normalize_study_sites(_pages(spark, root), run_ts)


def shard_misfits(spark: SparkSession, root: str, out: str | None = None,
                  tables: tuple[str, ...] = ("shards_a", "shards_b", "shards_c")) -> DataFrame:
    """Take over other extractors' shards and report every field that does not fit.

    Records that fit are written to ``<out>/landed`` under the declared schema; records
    with a misfit are written as they are to ``<out>/quarantine/<table>``.
    """
    wh = Warehouse(spark, root)
    out = out or storage.new_work_dir(spark, "shards")
    declared = REGISTRY_PAGES["studies"].dataType["protocolSection"].dataType
    reports = []
    for name in tables:
        rows = wh.table(name)
        section = rows.schema["studies"].dataType["protocolSection"].dataType
        checked = rows.withColumn("_misfits", misfit_fields(F.col("studies.protocolSection"), section, declared))
        good = conform_frame(checked.where(F.size("_misfits") == 0).drop("_misfits"), REGISTRY_PAGES)
        good.write.mode("append").parquet(f"{out}/landed")
        checked.where(F.size("_misfits") > 0).write.parquet(f"{out}/quarantine/{name}")
        kept_apart = spark.read.parquet(f"{out}/quarantine/{name}")
        reports.append(kept_apart.select(F.lit(name).alias("source_table"), "ingest_date", "run_id", "page_no", "pos",
                                         F.explode("_misfits").alias("field")).distinct())
    return reduce(DataFrame.unionByName, reports)


def latest_study_versions(spark: SparkSession, root: str) -> DataFrame:
    return records.latest_versions(records.record_versions(_pages(spark, root)))


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Extraction runs with their missing pages and the page from which to resume."""
    return records.run_completeness(_pages(spark, root))


def load_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Studies never loaded, outdated in the warehouse, or without a landed record."""
    studies = Warehouse(spark, root).staging.studies(["nct_id", "source_last_updated_date"])
    return records.load_backlog(latest_study_versions(spark, root), studies)


def protocol_amendments(spark: SparkSession, root: str) -> DataFrame:
    """Fields and links that each registry version of a study changed."""
    return amendments.protocol_amendments(_pages(spark, root))


def profile_landed_fields(spark: SparkSession, root: str) -> DataFrame:
    """How many landed records fill each field, per ingest date."""
    return profile.profile_fields(_pages(spark, root))


def repeated_pages(spark: SparkSession, root: str) -> DataFrame:
    return records.repeated_pages(_pages(spark, root))


def conform_shards(spark: SparkSession, root: str) -> DataFrame:
    """The landed shards read shard group by shard group into the declared schema."""
    from trialstar.sources.conform import read_conformed
    from trialstar.sources.schemas import REGISTRY_PAGES

    return read_conformed(spark, Warehouse(spark, root).path("registry_pages"), REGISTRY_PAGES)
