"""Data-quality jobs over the marts built from a warehouse folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialstar.jobs.params import RUN_TS
from trialstar.operators import quality as q
from trialstar.plans import marts
from trialstar.plans.quality import RULES, cardinality_violations
from trialstar.sources import schemas
from trialstar.sources.warehouse import Warehouse


def mart_tables(staging: marts.Staging, run_ts: datetime = RUN_TS) -> dict[str, DataFrame]:
    """The nine checked marts by name, as plans over committed staging."""
    models = staging.dimensions(run_ts)
    for kind, link in marts.LINKS.items():
        models[link.fact] = staging.fact(kind)
    return models


def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The marts with no more study columns than the rules test, so long texts are never read."""
    staging = Warehouse(spark, root).staging
    tested = {c for r in RULES if r.model == "dim_studies" for c in r.columns}
    studies = marts.dim_studies(staging.tables["studies"], staging.batches, RUN_TS,
                                sorted(tested & set(schemas.STUDIES.fieldNames())))
    return mart_tables(staging) | {"dim_studies": studies}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return q.not_null_failures(_models(spark, root), RULES)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return q.unique_failures(spark, _models(spark, root), RULES)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return q.accepted_values_violations(_models(spark, root), RULES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return q.relationship_failures(spark, _models(spark, root), RULES)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return q.unique_combination_failures(spark, _models(spark, root), RULES)


def check_cardinality(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return cardinality_violations(s.studies(["study_type"]), s.facts())
