-- Study dimension: latest committed version of each study with derived columns.
WITH l AS (
  SELECT * FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
)
SELECT study_key, nct_id, brief_title, official_title, acronym, brief_summary, detailed_description,
  overall_status, why_stopped,
  coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active,
  start_date, start_date_type, completion_date, completion_date_type, primary_completion_date,
  primary_completion_date_type, source_last_updated_date, source_last_updated_date_type,
  CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(start_date || '-01' AS DATE) END AS start_date_parsed,
  CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(completion_date || '-01' AS DATE) END AS completion_date_parsed,
  study_type, allocation, intervention_model, primary_purpose, masking, masking_description,
  patient_registry, target_duration, enrollment_count,
  CASE WHEN enrollment_count >= 1000 THEN 'Large' WHEN enrollment_count >= 100 THEN 'Medium'
       WHEN enrollment_count > 0 THEN 'Small' ELSE 'Unknown' END AS enrollment_category,
  healthy_volunteers, sex, minimum_age_years, maximum_age_years,
  CASE WHEN minimum_age_years >= 65 THEN 'Seniors' WHEN minimum_age_years >= 18 THEN 'Adults'
       WHEN maximum_age_years < 18 THEN 'Pediatric' ELSE 'All Ages' END AS age_group,
  has_expanded_access, has_dmc,
  TIMESTAMPTZ '2025-11-01 06:00:00+00' AS dbt_created_at,
  TIMESTAMPTZ '2025-11-01 06:00:00+00' AS dbt_updated_at,
  etl_created_at
FROM l
