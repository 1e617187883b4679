-- Values outside the 11 accepted-value lists, with row counts.
WITH dim_studies AS (SELECT study_key, nct_id, brief_title, overall_status, study_type, allocation, intervention_model, sex, etl_created_at, coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active, CASE WHEN enrollment_count >= 1000 THEN 'Large' WHEN enrollment_count >= 100 THEN 'Medium' WHEN enrollment_count > 0 THEN 'Small' ELSE 'Unknown' END AS enrollment_category, CASE WHEN minimum_age_years >= 65 THEN 'Seniors' WHEN minimum_age_years >= 18 THEN 'Adults' WHEN maximum_age_years < 18 THEN 'Pediatric' ELSE 'All Ages' END AS age_group FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
dim_sponsors AS (SELECT * FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
dim_conditions AS (SELECT * FROM stg_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
dim_interventions AS (SELECT * FROM stg_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
dim_sites AS (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
fact_study_sponsor AS (SELECT * FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
fact_study_condition AS (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
fact_study_intervention AS (SELECT * FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
fact_study_site AS (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)
SELECT 'dim_sponsors' AS model, 'sponsor_class' AS column_name, CAST(sponsor_class AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_sponsors WHERE sponsor_class IS NOT NULL AND CAST(sponsor_class AS VARCHAR) NOT IN ('INDUSTRY', 'NIH', 'FED', 'OTHER_GOV', 'NETWORK', 'OTHER', 'INDIV') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'overall_status' AS column_name, CAST(overall_status AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE overall_status IS NOT NULL AND CAST(overall_status AS VARCHAR) NOT IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION', 'COMPLETED', 'SUSPENDED', 'TERMINATED', 'WITHDRAWN', 'NOT_YET_RECRUITING', 'AVAILABLE', 'NO_LONGER_AVAILABLE', 'TEMPORARILY_NOT_AVAILABLE', 'APPROVED_FOR_MARKETING', 'WITHHELD', 'UNKNOWN') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'is_active' AS column_name, CAST(is_active AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE is_active IS NOT NULL AND CAST(is_active AS VARCHAR) NOT IN ('true', 'false') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'study_type' AS column_name, CAST(study_type AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE study_type IS NOT NULL AND CAST(study_type AS VARCHAR) NOT IN ('INTERVENTIONAL', 'OBSERVATIONAL', 'EXPANDED_ACCESS', 'OBSERVATIONAL_PATIENT_REGISTRY') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'allocation' AS column_name, CAST(allocation AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE allocation IS NOT NULL AND CAST(allocation AS VARCHAR) NOT IN ('RANDOMIZED', 'NON_RANDOMIZED', 'NA', 'N/A') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'intervention_model' AS column_name, CAST(intervention_model AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE intervention_model IS NOT NULL AND CAST(intervention_model AS VARCHAR) NOT IN ('SINGLE_GROUP', 'PARALLEL', 'CROSSOVER', 'FACTORIAL', 'SEQUENTIAL') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'enrollment_category' AS column_name, CAST(enrollment_category AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE enrollment_category IS NOT NULL AND CAST(enrollment_category AS VARCHAR) NOT IN ('Small', 'Medium', 'Large', 'Unknown') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'age_group' AS column_name, CAST(age_group AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE age_group IS NOT NULL AND CAST(age_group AS VARCHAR) NOT IN ('Pediatric', 'Adults', 'Seniors', 'All Ages') GROUP BY ALL
UNION ALL
SELECT 'dim_studies' AS model, 'sex' AS column_name, CAST(sex AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM dim_studies WHERE sex IS NOT NULL AND CAST(sex AS VARCHAR) NOT IN ('ALL', 'FEMALE', 'MALE') GROUP BY ALL
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'is_lead' AS column_name, CAST(is_lead AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM fact_study_sponsor WHERE is_lead IS NOT NULL AND CAST(is_lead AS VARCHAR) NOT IN ('true', 'false') GROUP BY ALL
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'is_collaborator' AS column_name, CAST(is_collaborator AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM fact_study_sponsor WHERE is_collaborator IS NOT NULL AND CAST(is_collaborator AS VARCHAR) NOT IN ('true', 'false') GROUP BY ALL
