"""Analytical jobs over the marts of a warehouse folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialstar.plans import access, analytics, documents, links, marts, recommendations
from trialstar.plans.calendar import dim_date as build_dim_date
from trialstar.plans.networks import sponsor_components
from trialstar.sources import storage
from trialstar.sources.warehouse import Warehouse

STALE_REFERENCE_DATE = date(2025, 10, 31)
CALENDAR_FIRST = date(2000, 1, 1)
CALENDAR_LAST = date(2030, 12, 31)
HOLIDAY_COUNTRY = "United States"


def _s(spark: SparkSession, root: str) -> marts.Staging:
    return Warehouse(spark, root).staging


def sponsor_portfolio(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    return analytics.sponsor_portfolio(
        marts.dim_sponsors(s.tables["sponsors"], s.batches), s.fact("sponsor"), s.study_flags())


def condition_study_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    return analytics.condition_study_counts(
        marts.dim_conditions(s.tables["conditions"], s.batches), s.fact("condition"),
        s.study_flags())


def top_active_conditions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return analytics.top_active_conditions(condition_study_counts(spark, root), k)


def country_site_activity(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    return analytics.country_site_activity(
        marts.dim_sites(s.tables["sites"], s.batches), s.fact("site"), s.study_flags())


def start_month_trend(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    return analytics.start_month_trend(
        s.studies(["start_date", "study_type", "overall_status", "enrollment_count"]))


def condition_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.condition_cooccurrence(_s(spark, root).fact("condition"))


def stale_active_studies(spark: SparkSession, root: str,
                         reference_date: date = STALE_REFERENCE_DATE) -> DataFrame:
    s = _s(spark, root)
    return analytics.stale_active_studies(
        s.studies(["nct_id", "overall_status", "source_last_updated_date"]), reference_date)


def sponsor_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return sponsor_components(_s(spark, root).fact("sponsor"))


def approx_distinct_conditions_by_country(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    return analytics.approx_distinct_conditions_by_country(
        marts.dim_sites(s.tables["sites"], s.batches), s.fact("site"), s.fact("condition"))


def enrollment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.enrollment_quantiles(_s(spark, root).studies(["study_type", "enrollment_count"]))


def dim_date(spark: SparkSession, root: str, first: date = CALENDAR_FIRST,
             last: date = CALENDAR_LAST, country: str = HOLIDAY_COUNTRY) -> DataFrame:
    holidays = Warehouse(spark, root).table("holiday_calendar")
    return build_dim_date(spark, holidays, first, last, country)


def planned_duration_months(spark: SparkSession, root: str) -> DataFrame:
    return analytics.planned_duration_months(
        _s(spark, root).studies(["start_date", "completion_date"]))


def country_count(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    return analytics.country_count(s.studies(["study_key"]), s.fact("site"),
                                   marts.dim_sites(s.tables["sites"], s.batches))


def complexity_score(spark: SparkSession, root: str, w_sites: float = 1.0,
                     w_interventions: float = 1.0, w_collaborators: float = 1.0) -> DataFrame:
    s = _s(spark, root)
    return analytics.complexity_score(s.studies(["study_key"]), s.fact("site"),
                                      s.fact("intervention"), s.fact("sponsor"),
                                      w_sites, w_interventions, w_collaborators)


def duration_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.study_duration_days(_s(spark, root).studies(["target_duration"]))


def sites_near_point(spark: SparkSession, root: str, lat: float = 40.0, lon: float = -75.0,
                     radius_km: float = 1500.0) -> DataFrame:
    s = _s(spark, root)
    return analytics.sites_near_point(marts.site_coordinates(s.tables["sites"], s.batches),
                                      lat, lon, radius_km)


def termination_risk_model(spark: SparkSession, root: str, reg_param: float = 0.01) -> DataFrame:
    """Fit the early-termination model on finished studies and score the active ones."""
    from trialstar.plans import risk

    s = _s(spark, root)
    storage.ensure_checkpoint_root(spark)
    features = risk.study_features(
        s.studies(list(risk.STUDY_COLUMNS)), s.facts(),
        marts.dim_sponsors(s.tables["sponsors"], s.batches),
    ).checkpoint()
    return risk.score_active(risk.fit(features, reg_param), features)


def termination_rate_by_sponsor_class(spark: SparkSession, root: str) -> DataFrame:
    """Share of finished studies stopped early, per lead-sponsor class and study type."""
    from trialstar.plans import risk

    s = _s(spark, root)
    return risk.termination_rates(
        s.studies(["overall_status", "study_type"]), s.fact("sponsor"),
        marts.dim_sponsors(s.tables["sponsors"], s.batches))


def site_enrollment_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Active studies per site and planned enrollment shared evenly over each study's sites."""
    s = _s(spark, root)
    return analytics.site_enrollment_capacity(
        s.studies(["overall_status", "enrollment_count"]), s.fact("site"),
        marts.dim_sites(s.tables["sites"], s.batches))


def competing_studies(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of active studies after the same patients: one condition, one country, overlapping ages."""
    s = _s(spark, root)
    return links.competing_studies(s.studies(links.COMPETITION_COLUMNS), s.fact("condition"),
                                   marts.dim_sites(s.tables["sites"], s.batches), s.fact("site"))


def study_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every study as one nested JSON document, for a search index or an API, and read them back."""
    s = _s(spark, root)
    out = out or f"{storage.new_work_dir(spark, 'documents')}/studies"
    found = documents.study_documents(s.studies(documents.DOCUMENT_COLUMNS), s.facts(), s.entities())
    found.write.json(out)
    return spark.read.schema(found.schema).json(out)


def eligibility_criteria_items(spark: SparkSession, root: str) -> DataFrame:
    """Every study's inclusion and exclusion criteria, one row each."""
    return documents.criteria_items(_s(spark, root).studies(["eligibility_criteria"]))


def recommend_sites(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Further sites for each active study: those with the most experience in its conditions."""
    s = _s(spark, root)
    storage.ensure_checkpoint_root(spark)
    conditions, site_links = s.fact("condition"), s.fact("site")
    sites = marts.dim_sites(s.tables["sites"], s.batches)
    experience = recommendations.site_experience(sites, site_links, conditions).checkpoint()
    return recommendations.recommend_sites(s.study_flags().where("is_active"), conditions, site_links, experience, k)


def underserved_places(spark: SparkSession, root: str) -> DataFrame:
    """How far it is from every place where a condition was studied to its nearest active study."""
    s = _s(spark, root)
    storage.ensure_checkpoint_root(spark)
    return access.underserved_places(access.studied_places(
        marts.site_coordinates(s.tables["sites"], s.batches), s.fact("site"), s.fact("condition"),
        s.study_flags()).checkpoint())


def comparable_studies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Precedents of each active study: completed ones on a shared condition with the most similar description."""
    from trialstar.plans import precedents

    s = _s(spark, root)
    storage.ensure_checkpoint_root(spark)
    studies = s.studies(["overall_status", *precedents.TEXT_COLUMNS]).checkpoint()
    return precedents.comparable_studies(studies, s.fact("condition"), precedents.term_vectors(studies), k)
