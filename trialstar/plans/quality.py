"""The 73 declared checks on the marts, and the link-cardinality check."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.operators.quality import Rule

# Accepted values of the checked mart columns.
SPONSOR_CLASSES = ("INDUSTRY", "NIH", "FED", "OTHER_GOV", "NETWORK", "OTHER", "INDIV")
OVERALL_STATUSES = (
    "RECRUITING", "ACTIVE_NOT_RECRUITING", "ENROLLING_BY_INVITATION", "COMPLETED", "SUSPENDED",
    "TERMINATED", "WITHDRAWN", "NOT_YET_RECRUITING", "AVAILABLE", "NO_LONGER_AVAILABLE",
    "TEMPORARILY_NOT_AVAILABLE", "APPROVED_FOR_MARKETING", "WITHHELD", "UNKNOWN",
)
STUDY_TYPES = ("INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS", "OBSERVATIONAL_PATIENT_REGISTRY")
ALLOCATIONS = ("RANDOMIZED", "NON_RANDOMIZED", "NA", "N/A")
INTERVENTION_MODELS = ("SINGLE_GROUP", "PARALLEL", "CROSSOVER", "FACTORIAL", "SEQUENTIAL")
ENROLLMENT_CATEGORIES = ("Small", "Medium", "Large", "Unknown")
AGE_GROUPS = ("Pediatric", "Adults", "Seniors", "All Ages")
SEXES = ("ALL", "FEMALE", "MALE")
BOOLEANS = ("true", "false")


def _nn(model: str, *cols: str) -> list[Rule]:
    return [Rule(model, "not_null", (c,)) for c in cols]


def _uq(model: str, *cols: str) -> list[Rule]:
    return [Rule(model, "unique", (c,)) for c in cols]


def _av(model: str, col: str, values: tuple[str, ...]) -> Rule:
    return Rule(model, "accepted_values", (col,), values)


def _rel(model: str, col: str, parent: str, parent_col: str) -> Rule:
    return Rule(model, "relationships", (col,), parent=parent, parent_column=parent_col)


def _link_rules(model: str, key: str, entity_key: str, dimension: str) -> list[Rule]:
    return [
        *_uq(model, key),
        *_nn(model, key, "study_key", entity_key, "etl_created_at"),
        _rel(model, "study_key", "dim_studies", "study_key"),
        _rel(model, entity_key, dimension, entity_key),
    ]


RULES: list[Rule] = [
    *_uq("dim_conditions", "condition_key", "condition_name"),
    *_nn("dim_conditions", "condition_key", "condition_name", "etl_created_at"),
    *_uq("dim_interventions", "intervention_key"),
    *_nn("dim_interventions", "intervention_key", "intervention_type", "intervention_name",
         "etl_created_at"),
    *_uq("dim_sites", "site_key"),
    *_nn("dim_sites", "site_key", "etl_created_at"),
    *_uq("dim_sponsors", "sponsor_key", "sponsor_name"),
    *_nn("dim_sponsors", "sponsor_key", "sponsor_name", "sponsor_class", "etl_created_at"),
    _av("dim_sponsors", "sponsor_class", SPONSOR_CLASSES),
    *_uq("dim_studies", "study_key", "nct_id"),
    *_nn("dim_studies", "study_key", "nct_id", "brief_title", "overall_status", "is_active",
         "enrollment_category", "age_group", "etl_created_at"),
    _av("dim_studies", "overall_status", OVERALL_STATUSES),
    _av("dim_studies", "is_active", BOOLEANS),
    _av("dim_studies", "study_type", STUDY_TYPES),
    _av("dim_studies", "allocation", ALLOCATIONS),
    _av("dim_studies", "intervention_model", INTERVENTION_MODELS),
    _av("dim_studies", "enrollment_category", ENROLLMENT_CATEGORIES),
    _av("dim_studies", "age_group", AGE_GROUPS),
    _av("dim_studies", "sex", SEXES),
    *_link_rules("fact_study_condition", "study_condition_key", "condition_key", "dim_conditions"),
    Rule("fact_study_condition", "unique_combination_of_columns", ("study_key", "condition_key")),
    *_link_rules("fact_study_intervention", "study_intervention_key", "intervention_key",
                 "dim_interventions"),
    Rule("fact_study_intervention", "unique_combination_of_columns",
         ("study_key", "intervention_key")),
    *_link_rules("fact_study_site", "study_site_key", "site_key", "dim_sites"),
    Rule("fact_study_site", "unique_combination_of_columns", ("study_key", "site_key")),
    *_link_rules("fact_study_sponsor", "study_sponsor_key", "sponsor_key", "dim_sponsors"),
    *_nn("fact_study_sponsor", "is_lead", "is_collaborator"),
    _av("fact_study_sponsor", "is_lead", BOOLEANS),
    _av("fact_study_sponsor", "is_collaborator", BOOLEANS),
]


def cardinality_violations(studies: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Studies breaking the documented link cardinalities.

    ``one_lead``: lead-sponsor links other than 1; ``has_condition``: no
    condition link; ``has_intervention``: an INTERVENTIONAL study with no
    intervention link.  ``studies`` holds ``study_key`` and ``study_type``.
    """
    tagged = (
        facts["sponsor"].where(F.col("is_lead")).select("study_key", F.lit("lead").alias("_k"))
        .unionByName(facts["condition"].select("study_key", F.lit("condition").alias("_k")))
        .unionByName(facts["intervention"].select("study_key", F.lit("intervention").alias("_k")))
    )
    counts = tagged.groupBy("study_key").agg(
        F.count_if(F.col("_k") == "lead").alias("leads"),
        F.count_if(F.col("_k") == "condition").alias("conditions"),
        F.count_if(F.col("_k") == "intervention").alias("interventions"),
    )
    s = studies.select("study_key", "study_type").join(counts, "study_key", "left").select(
        "study_key", "study_type",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("leads", "conditions", "interventions")],
    )
    checks = F.array(
        F.when(F.col("leads") != 1, F.struct(F.lit("one_lead").alias("rule"),
                                             F.col("leads").alias("observed"))),
        F.when(F.col("conditions") == 0, F.struct(F.lit("has_condition").alias("rule"),
                                                  F.col("conditions").alias("observed"))),
        F.when((F.col("study_type") == "INTERVENTIONAL") & (F.col("interventions") == 0),
               F.struct(F.lit("has_intervention").alias("rule"),
                        F.col("interventions").alias("observed"))),
    )
    return (s.select("study_key", F.explode(checks).alias("v")).where(F.col("v").isNotNull())
            .select("study_key", "v.rule", F.col("v.observed").cast("bigint").alias("observed")))
