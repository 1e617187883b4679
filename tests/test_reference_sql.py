"""Every job that has reference SQL returns the same rows and columns as that SQL."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_views, spark_rows, sql_rows
from tests.conftest import data_dir
from trialstar.jobs import analytics, checks, history, loads, marts, records
from trialstar.plans.oracle import load

JOBS = {
    "dim_studies": marts.dim_studies,
    "dim_sponsors": marts.dim_sponsors,
    "dim_conditions": marts.dim_conditions,
    "dim_interventions": marts.dim_interventions,
    "dim_sites": marts.dim_sites,
    "site_coordinates": marts.site_coordinates,
    "fact_study_sponsor": marts.fact_study_sponsor,
    "fact_study_condition": marts.fact_study_condition,
    "fact_study_intervention": marts.fact_study_intervention,
    "fact_study_site": marts.fact_study_site,
    "fact_study_snapshot": marts.study_snapshot,
    "child_counts": marts.child_counts,
    "sponsor_portfolio": analytics.sponsor_portfolio,
    "condition_study_counts": analytics.condition_study_counts,
    "top_active_conditions": analytics.top_active_conditions,
    "country_site_activity": analytics.country_site_activity,
    "start_month_trend": analytics.start_month_trend,
    "condition_cooccurrence": analytics.condition_cooccurrence,
    "stale_active_studies": analytics.stale_active_studies,
    "planned_duration_months": analytics.planned_duration_months,
    "country_count": analytics.country_count,
    "complexity_score": analytics.complexity_score,
    "duration_days": analytics.duration_days,
    "sites_near_point": analytics.sites_near_point,
    "termination_rate_by_sponsor_class": analytics.termination_rate_by_sponsor_class,
    "site_enrollment_capacity": analytics.site_enrollment_capacity,
}

OPTIONAL = {
    "dim_date": analytics.dim_date,
    "check_not_null": checks.check_not_null,
    "check_unique": checks.check_unique,
    "check_accepted_values": checks.check_accepted_values,
    "check_relationships": checks.check_relationships,
    "check_unique_combination": checks.check_unique_combination,
    "check_cardinality": checks.check_cardinality,
    "snapshot_history": history.snapshot_history,
    "status_transitions": history.status_transitions,
    "status_durations": history.status_durations,
    "batch_diff": history.batch_diff,
    "stale_reloads": history.stale_reloads,
    "load_audit": history.load_audit,
    "committed_batches": history.committed_batches,
    "high_water_mark": history.high_water_mark,
    "incremental_filter": history.incremental_filter,
    "key_consistency": history.key_consistency,
    "valid_studies": records.valid_studies,
    "decode_records": records.decode_records,
    "reject_records": records.reject_records,
    "scan_protocol": records.scan_protocol,
    "latest_study_versions": records.latest_study_versions,
    "repeated_pages": records.repeated_pages,
    "normalize_studies": records.normalize_studies,
    "normalize_sponsors": records.normalize_sponsors,
    "normalize_study_sponsors": records.normalize_study_sponsors,
    "normalize_conditions": records.normalize_conditions,
    "normalize_study_conditions": records.normalize_study_conditions,
    "normalize_interventions": records.normalize_interventions,
    "normalize_study_interventions": records.normalize_study_interventions,
    "normalize_sites": records.normalize_sites,
    "normalize_study_sites": records.normalize_study_sites,
    "build_marts": loads.build_marts,
    "run_quality_checks": loads.run_quality_checks,
    "keyed_upsert": loads.keyed_upsert,
    "append_new_columns": loads.append_new_columns,
    "replay_landed_days": loads.replay_landed_days,
    "restore_missing_parents": loads.restore_missing_parents,
    "vanished_links": history.vanished_links,
    "run_completeness": records.run_completeness,
    "load_backlog": records.load_backlog,
    "eligibility_criteria_items": analytics.eligibility_criteria_items,
    "study_documents": analytics.study_documents,
    "competing_studies": analytics.competing_studies,
    "recommend_sites": analytics.recommend_sites,
    "underserved_places": analytics.underserved_places,
    "protocol_amendments": records.protocol_amendments,
    "profile_landed_fields": records.profile_landed_fields,
    "merge_name_variants": loads.merge_name_variants,
}


def _cases():
    from trialstar.plans.oracle import load_all

    have = load_all()
    cases = []
    for scale in ("sf0.01", "odd"):
        for name, job in {**JOBS, **OPTIONAL}.items():
            if name in have:
                cases.append(pytest.param(scale, name, job, id=f"{scale}-{name}"))
    return cases


@pytest.mark.parametrize("scale,name,job", _cases())
def test_matches_reference_sql(spark, scale, name, job):
    folder = data_dir(scale)
    df = job(spark, folder)
    names, expected = sql_rows(duckdb_views(folder), load(name))
    assert df.columns == names
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
