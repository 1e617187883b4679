"""The star schema: five dimensions, four link facts and the study snapshot.

Every mart reads committed staging only.  Staging is append-only and a key
comes back in later loads, so each mart keeps the latest committed row per
key (greatest ``etl_created_at``, ties to the greater ``batch_id``); whole-row
duplicates from retried loads collapse into one row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.functions import (
    age_group,
    date_key,
    enrollment_category,
    is_active,
    month_start,
    snapshot_key,
)
from trialstar.operators.dedup import latest_wins
from trialstar.sources import schemas
from trialstar.sources.staging import committed

LATEST = ("etl_created_at", "batch_id")
# Staging columns that the derived columns of the study dimension are made from.
DERIVED_FROM = ("overall_status", "start_date", "completion_date", "enrollment_count",
                "minimum_age_years", "maximum_age_years")


@dataclass(frozen=True)
class Link:
    """A link table: its key, the entity key it points to, and its columns."""

    staging: str
    fact: str
    key: str
    entity_key: str
    dimension: str

    @property
    def columns(self) -> list[str]:
        return schemas.STAGING[self.staging].fieldNames()


LINKS = {
    "sponsor": Link("study_sponsors", "fact_study_sponsor", "study_sponsor_key", "sponsor_key",
                    "dim_sponsors"),
    "condition": Link("study_conditions", "fact_study_condition", "study_condition_key",
                      "condition_key", "dim_conditions"),
    "intervention": Link("study_interventions", "fact_study_intervention",
                         "study_intervention_key", "intervention_key", "dim_interventions"),
    "site": Link("study_sites", "fact_study_site", "study_site_key", "site_key", "dim_sites"),
}

ENTITY_KEYS = {
    "studies": "study_key",
    "sponsors": "sponsor_key",
    "conditions": "condition_key",
    "interventions": "intervention_key",
    "sites": "site_key",
}


def latest_committed(staging: DataFrame, batches: DataFrame, key: str,
                     columns: list[str]) -> DataFrame:
    """The latest committed row per key, taken whole."""
    return latest_wins(committed(staging, batches), [key], LATEST, columns)


# ---------------------------------------------------------------- dimensions

DIM_STUDIES_COLUMNS = [
    "study_key", "nct_id", "brief_title", "official_title", "acronym", "brief_summary",
    "detailed_description", "overall_status", "why_stopped", "is_active", "start_date",
    "start_date_type", "completion_date", "completion_date_type", "primary_completion_date",
    "primary_completion_date_type", "source_last_updated_date", "source_last_updated_date_type",
    "start_date_parsed", "completion_date_parsed", "study_type", "allocation",
    "intervention_model", "primary_purpose", "masking", "masking_description",
    "patient_registry", "target_duration", "enrollment_count", "enrollment_category",
    "healthy_volunteers", "sex", "minimum_age_years", "maximum_age_years", "age_group",
    "has_expanded_access", "has_dmc", "dbt_created_at", "dbt_updated_at", "etl_created_at",
]


def study_versions(stg_studies: DataFrame, batches: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """The latest committed staging row of each study.

    Pass ``columns`` to carry only those: the winner is decided by load time
    and batch alone, so a narrow pick returns the same row's values while the
    scan skips the long text columns.
    """
    cols = columns or schemas.STUDIES.fieldNames()
    if "study_key" not in cols:
        cols = ["study_key", *cols]
    return latest_committed(stg_studies, batches, "study_key", cols)


def study_flags(stg_studies: DataFrame, batches: DataFrame) -> DataFrame:
    """``(study_key, is_active)`` of every study in the dimension."""
    return study_versions(stg_studies, batches, ["overall_status"]).select(
        "study_key", is_active("overall_status").alias("is_active")
    )


def dim_studies(stg_studies: DataFrame, batches: DataFrame, run_ts: datetime,
                columns: list[str] | None = None) -> DataFrame:
    """Study dimension with activity flag, month dates, enrollment band and age group.

    With ``columns``, only these of the staging columns are read and returned, besides those
    that the derived columns need.
    """
    ts = F.lit(run_ts).cast("timestamp")
    if columns is not None:
        columns = sorted({*columns, *DERIVED_FROM})
    studies = study_versions(stg_studies, batches, columns).withColumns(
        {
            "is_active": is_active("overall_status"),
            "start_date_parsed": month_start("start_date"),
            "completion_date_parsed": month_start("completion_date"),
            "enrollment_category": enrollment_category("enrollment_count"),
            "age_group": age_group("minimum_age_years", "maximum_age_years"),
            "dbt_created_at": ts,
            "dbt_updated_at": ts,
        }
    )
    return studies.select(*[c for c in DIM_STUDIES_COLUMNS if c in studies.columns])


def dim_sponsors(stg_sponsors: DataFrame, batches: DataFrame) -> DataFrame:
    return latest_committed(stg_sponsors, batches, "sponsor_key", schemas.SPONSORS.fieldNames())


def dim_conditions(stg_conditions: DataFrame, batches: DataFrame) -> DataFrame:
    return latest_committed(stg_conditions, batches, "condition_key",
                            schemas.CONDITIONS.fieldNames())


def dim_interventions(stg_interventions: DataFrame, batches: DataFrame) -> DataFrame:
    return latest_committed(stg_interventions, batches, "intervention_key",
                            schemas.INTERVENTIONS.fieldNames())


def site_coordinates(stg_sites: DataFrame, batches: DataFrame) -> DataFrame:
    """Site dimension that keeps latitude and longitude."""
    return latest_committed(stg_sites, batches, "site_key", schemas.SITES.fieldNames()).select(
        "site_key", "facility_name", "city", F.col("state").alias("site_state"), "zip",
        "country", "latitude", "longitude", "etl_created_at",
    )


def dim_sites(stg_sites: DataFrame, batches: DataFrame) -> DataFrame:
    """Site dimension: state renamed to ``site_state``, coordinates left out."""
    return site_coordinates(stg_sites, batches).drop("latitude", "longitude")


# ---------------------------------------------------------------- link facts

def link_fact(stg_link: DataFrame, batches: DataFrame, link: Link) -> DataFrame:
    """A link fact as a whole: the latest committed row of every link key ever loaded.

    Links that later loads no longer carry are kept, as are orphans.
    """
    return latest_committed(stg_link, batches, link.key, link.columns)


# ---------------------------------------------------------------- snapshot

COUNT_COLUMNS = {
    "sponsor": "num_sponsors",
    "condition": "num_conditions",
    "intervention": "num_interventions",
    "site": "num_sites",
}


def child_counts(facts: dict[str, DataFrame]) -> DataFrame:
    """Per study with any link: its number of rows in each of the four link facts.

    The four facts are unioned and counted in one aggregation, so the counts
    cost a single shuffle on ``study_key`` (partially aggregated map-side)
    instead of one join per fact.
    """
    tagged = None
    for kind, fact in facts.items():
        part = fact.select("study_key", F.lit(kind).alias("_kind"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("study_key").agg(
        *[F.count_if(F.col("_kind") == kind).alias(name) for kind, name in COUNT_COLUMNS.items()]
    )


SNAPSHOT_STUDY_COLUMNS = ["study_key", "overall_status", "enrollment_count"]


def study_snapshot(studies: DataFrame, facts: dict[str, DataFrame], snapshot_date: date,
                   run_ts: datetime) -> DataFrame:
    """One row per study for the given date, with its link counts.

    ``studies`` holds the dimension's ``study_key``, ``overall_status`` and
    ``enrollment_count`` (a narrow read of it is enough).  Both sides of the
    join are hash-partitioned on ``study_key`` by their own aggregations, so
    the left join adds no shuffle unless the counts are broadcast.
    """
    day = F.lit(snapshot_date).cast("date")
    counts = child_counts(facts)
    base = studies.select(*SNAPSHOT_STUDY_COLUMNS, is_active("overall_status").alias("is_active"))
    joined = base.join(counts, "study_key", "left")
    return joined.select(
        snapshot_key(day, F.col("study_key")).alias("snapshot_key"),
        date_key(day).alias("snapshot_date_key"),
        "study_key",
        "overall_status",
        "enrollment_count",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS.values()],
        "is_active",
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


@dataclass
class Staging:
    """The staging tables and the load log a model run reads."""

    tables: dict[str, DataFrame]
    batches: DataFrame

    def fact(self, kind: str) -> DataFrame:
        link = LINKS[kind]
        return link_fact(self.tables[link.staging], self.batches, link)

    def facts(self) -> dict[str, DataFrame]:
        return {kind: self.fact(kind) for kind in LINKS}

    def dim_studies(self, run_ts: datetime) -> DataFrame:
        return dim_studies(self.tables["studies"], self.batches, run_ts)

    def dimensions(self, run_ts: datetime) -> dict[str, DataFrame]:
        return {"dim_studies": self.dim_studies(run_ts), **self.entities()}

    def entities(self) -> dict[str, DataFrame]:
        """The dimensions of what studies are linked to."""
        return {
            "dim_sponsors": dim_sponsors(self.tables["sponsors"], self.batches),
            "dim_conditions": dim_conditions(self.tables["conditions"], self.batches),
            "dim_interventions": dim_interventions(self.tables["interventions"], self.batches),
            "dim_sites": dim_sites(self.tables["sites"], self.batches),
        }

    def studies(self, columns: list[str]) -> DataFrame:
        """A narrow read of the study dimension's source columns."""
        return study_versions(self.tables["studies"], self.batches, columns)

    def study_flags(self) -> DataFrame:
        return study_flags(self.tables["studies"], self.batches)

    def snapshot(self, snapshot_date: date, run_ts: datetime) -> DataFrame:
        return study_snapshot(self.studies(SNAPSHOT_STUDY_COLUMNS), self.facts(), snapshot_date,
                              run_ts)
