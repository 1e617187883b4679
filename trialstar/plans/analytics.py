"""Analytical questions over the star schema.

Inputs are the marts (or narrow reads of them).  Distinct counts are done
as a ``groupBy`` on the (group, study) pair first, then a partially
aggregated count per group, so a hot group -- a sponsor leading a tenth of
all studies, a country holding most sites -- is combined map-side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialstar.functions import (
    EARTH_RADIUS_KM,
    duration_days,
    haversine_km,
    is_active,
    iso_date,
    month_start,
)


def _zero(*cols: str) -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def sponsor_portfolio(sponsors: DataFrame, sponsor_links: DataFrame,
                      study_flags: DataFrame) -> DataFrame:
    """Per sponsor: studies it leads, studies it collaborates on, active led studies."""
    per_study = (
        sponsor_links.join(study_flags, "study_key")
        .groupBy("sponsor_key", "study_key")
        .agg(F.bool_or("is_lead").alias("lead"), F.bool_or("is_collaborator").alias("collab"),
             F.bool_or("is_active").alias("active"))
    )
    per_sponsor = per_study.groupBy("sponsor_key").agg(
        F.count_if("lead").alias("lead_studies"),
        F.count_if("collab").alias("collab_studies"),
        F.count_if(F.col("lead") & F.col("active")).alias("active_lead_studies"),
    )
    return sponsors.select("sponsor_key", "sponsor_name", "sponsor_class").join(
        per_sponsor, "sponsor_key", "left"
    ).select("sponsor_key", "sponsor_name", "sponsor_class",
             *_zero("lead_studies", "collab_studies", "active_lead_studies"))


def condition_study_counts(conditions: DataFrame, condition_links: DataFrame,
                           study_flags: DataFrame) -> DataFrame:
    """Per condition: distinct studies naming it and the active ones among them."""
    per_study = (
        condition_links.select("condition_key", "study_key").join(study_flags, "study_key")
        .groupBy("condition_key", "study_key").agg(F.bool_or("is_active").alias("active"))
    )
    counts = per_study.groupBy("condition_key").agg(
        F.count(F.lit(1)).alias("n_studies"), F.count_if("active").alias("n_active"))
    return conditions.select("condition_key", "condition_name").join(
        counts, "condition_key", "left"
    ).select("condition_key", "condition_name", *_zero("n_studies", "n_active"))


def top_active_conditions(condition_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` conditions with the most active studies (a top-k report).

    Ties go to the smaller name in code-point order, then the smaller key.
    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of
    ``k`` rows per partition, so nothing is sorted globally.
    """
    order = [F.col("n_active").desc(), F.col("condition_name").asc(), F.col("condition_key").asc()]
    top = condition_counts.where(F.col("n_active") > 0).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "condition_key", "condition_name", "n_active", "n_studies",
    )


def country_site_activity(sites: DataFrame, site_links: DataFrame,
                          study_flags: DataFrame) -> DataFrame:
    """Per country: sites, studies with sites there, and active ones among them."""
    located = sites.where(F.col("country").isNotNull()).select("site_key", "country")
    n_sites = located.groupBy("country").agg(F.count(F.lit(1)).alias("n_sites"))
    per_study = (
        site_links.select("site_key", "study_key").join(located, "site_key")
        .join(study_flags, "study_key")
        .groupBy("country", "study_key").agg(F.bool_or("is_active").alias("active"))
    )
    studies = per_study.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_studies"), F.count_if("active").alias("n_active"))
    return n_sites.join(studies, "country", "left").select(
        "country", "n_sites", *_zero("n_studies", "n_active"))


def start_month_trend(studies: DataFrame) -> DataFrame:
    """Studies started per month and study type, active count, total enrollment.

    ``studies`` holds ``start_date``, ``study_type``, ``overall_status`` and
    ``enrollment_count`` of the study dimension.
    """
    from trialstar.functions import is_active

    return (
        studies.withColumn("start_month", month_start("start_date"))
        .where(F.col("start_month").isNotNull())
        .groupBy("start_month", "study_type")
        .agg(F.count(F.lit(1)).alias("n_studies"),
             F.count_if(is_active("overall_status")).alias("n_active"),
             F.sum("enrollment_count").cast("bigint").alias("total_enrollment"))
    )


def condition_cooccurrence(condition_links: DataFrame, min_studies: int = 2) -> DataFrame:
    """Pairs of conditions named together by at least ``min_studies`` studies.

    A condition named by fewer than ``min_studies`` studies cannot be in such
    a pair, so those links are dropped before the self-join on ``study_key``
    (apriori pruning).  The join is an equi-join, so adaptive execution can
    split a study with very many conditions across tasks.
    """
    links = condition_links.select("study_key", "condition_key").distinct()
    frequent = (links.groupBy("condition_key").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_studies).select("condition_key"))
    kept = links.join(frequent, "condition_key", "left_semi")
    a = kept.select("study_key", F.col("condition_key").alias("condition_key_a"))
    b = kept.select("study_key", F.col("condition_key").alias("condition_key_b"))
    pairs = a.join(b, "study_key").where(F.col("condition_key_a") < F.col("condition_key_b"))
    return (pairs.groupBy("condition_key_a", "condition_key_b")
            .agg(F.count(F.lit(1)).alias("n_studies"))
            .where(F.col("n_studies") >= min_studies))


def stale_active_studies(studies: DataFrame, reference_date: date,
                         max_age_days: int = 365) -> DataFrame:
    """Active studies last updated more than ``max_age_days`` before the reference date.

    ``studies`` holds ``study_key``, ``nct_id``, ``overall_status``,
    ``source_last_updated_date``.
    """
    from trialstar.functions import is_active

    ref = F.lit(reference_date).cast("date")
    return (
        studies.where(is_active("overall_status"))
        .withColumn("last_update_date", iso_date("source_last_updated_date"))
        .where(F.col("last_update_date") < F.date_sub(ref, max_age_days))
        .select("study_key", "nct_id", "overall_status", "last_update_date",
                F.datediff(ref, F.col("last_update_date")).cast("int").alias("days_since_update"))
    )


def approx_distinct_conditions_by_country(sites: DataFrame, site_links: DataFrame,
                                          condition_links: DataFrame,
                                          log2_buckets: int = 14) -> DataFrame:
    """Per country with linked studies: estimated distinct condition keys.

    HyperLogLog sketches of this size stay within 5% for small and large counts.  They merge map-side, so the estimate for a country
    holding most of the sites never gathers its rows in one task.
    """
    located = sites.where(F.col("country").isNotNull()).select("site_key", "country")
    country_studies = (site_links.select("site_key", "study_key").join(located, "site_key")
                       .select("country", "study_key").distinct())
    with_conditions = country_studies.join(
        condition_links.select("study_key", "condition_key"), "study_key", "left")
    return with_conditions.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("condition_key", log2_buckets))
        .cast("bigint").alias("approx_conditions"))


def enrollment_quantiles(studies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of enrollment per study type.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    e = F.col("enrollment_count")
    q = F.percentile_approx(e, [0.5, 0.9, 0.99], accuracy)
    return (
        studies.where(e.isNotNull()).groupBy("study_type")
        .agg(F.count(e).alias("n_values"), q.alias("q"))
        .select("study_type", "n_values", F.col("q")[0].cast("bigint").alias("p50"),
                F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))
    )


def planned_duration_months(studies: DataFrame) -> DataFrame:
    """Whole months between the parsed start and completion months (NULL if either is)."""
    s, c = month_start("start_date"), month_start("completion_date")
    months = (F.year(c) * 12 + F.month(c)) - (F.year(s) * 12 + F.month(s))
    return studies.select("study_key", months.cast("int").alias("planned_duration_months"))


def country_count(studies: DataFrame, site_links: DataFrame, sites: DataFrame) -> DataFrame:
    """Per study: distinct non-NULL countries of the sites it links to."""
    located = sites.where(F.col("country").isNotNull()).select("site_key", "country")
    counts = (site_links.select("study_key", "site_key").join(located, "site_key")
              .select("study_key", "country").distinct()
              .groupBy("study_key").agg(F.count(F.lit(1)).alias("country_count")))
    return studies.select("study_key").join(counts, "study_key", "left").select(
        "study_key", *_zero("country_count"))


def complexity_score(studies: DataFrame, site_links: DataFrame, intervention_links: DataFrame,
                     sponsor_links: DataFrame, w_sites: float = 1.0,
                     w_interventions: float = 1.0, w_collaborators: float = 1.0) -> DataFrame:
    """Weighted average of a study's site, intervention and collaborator link counts."""
    tagged = (
        site_links.select("study_key", F.lit("s").alias("_k"))
        .unionByName(intervention_links.select("study_key", F.lit("i").alias("_k")))
        .unionByName(sponsor_links.where(F.col("is_collaborator"))
                     .select("study_key", F.lit("c").alias("_k")))
    )
    counts = tagged.groupBy("study_key").agg(
        F.count_if(F.col("_k") == "s").alias("num_sites"),
        F.count_if(F.col("_k") == "i").alias("num_interventions"),
        F.count_if(F.col("_k") == "c").alias("num_collaborators"),
    )
    out = studies.select("study_key").join(counts, "study_key", "left").select(
        "study_key", *_zero("num_sites", "num_interventions", "num_collaborators"))
    total = w_sites + w_interventions + w_collaborators
    score = (F.lit(w_sites) * F.col("num_sites") + F.lit(w_interventions) * F.col("num_interventions")
             + F.lit(w_collaborators) * F.col("num_collaborators")) / F.lit(total)
    return out.withColumn("complexity_score", score.cast("double"))


def study_duration_days(studies: DataFrame) -> DataFrame:
    """Target follow-up duration of each study in days."""
    return studies.select("study_key", "target_duration",
                          duration_days("target_duration").alias("duration_days"))


def sites_near_point(sites: DataFrame, lat: float, lon: float, radius_km: float,
                     earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Sites within ``radius_km`` of a point, with their great-circle distance.

    A latitude band (cheap, and pushed to the scan when the input is a
    stored table) discards most sites before the trigonometry runs.
    """
    import math

    band = math.degrees(radius_km / earth_radius_km) + 1e-6
    dist = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"),
                        earth_radius_km)
    return (
        sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .where(F.col("latitude").between(lat - band, lat + band))
        .withColumn("distance_km", dist)
        .where(F.col("distance_km") <= radius_km)
        .select("site_key", "facility_name", "city", "country", "distance_km")
    )


def site_enrollment_capacity(studies: DataFrame, site_links: DataFrame,
                             sites: DataFrame) -> DataFrame:
    """Per site with active studies: their number and the planned enrollment they bring.

    A study's planned enrollment (NULL or negative counts as 0) is shared out
    evenly over all of its sites.  Link counts per study and the shares are
    computed on the ``study_key`` partitioning; one shuffle on ``site_key``
    then sums the shares.
    """
    links = site_links.select("study_key", "site_key").distinct()
    per_study = links.groupBy("study_key").agg(F.count(F.lit(1)).alias("n_sites"))
    active = studies.where(is_active("overall_status")).select(
        "study_key",
        F.greatest(F.coalesce(F.col("enrollment_count"), F.lit(0)), F.lit(0)).alias("planned"))
    shares = (links.join(active, "study_key").join(per_study, "study_key")
              .select("site_key", (F.col("planned") / F.col("n_sites")).alias("share")))
    per_site = shares.groupBy("site_key").agg(
        F.count(F.lit(1)).alias("active_studies"),
        F.sum("share").cast("double").alias("planned_enrollment"),
    )
    return sites.select("site_key", "facility_name", "city", "country").join(
        per_site, "site_key")
