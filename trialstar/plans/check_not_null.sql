-- The 39 not-null rules on the marts.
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
SELECT 'dim_conditions' AS model, 'condition_key' AS column_name, count_if(condition_key IS NULL)::BIGINT AS failures FROM dim_conditions
UNION ALL
SELECT 'dim_conditions' AS model, 'condition_name' AS column_name, count_if(condition_name IS NULL)::BIGINT AS failures FROM dim_conditions
UNION ALL
SELECT 'dim_conditions' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM dim_conditions
UNION ALL
SELECT 'dim_interventions' AS model, 'intervention_key' AS column_name, count_if(intervention_key IS NULL)::BIGINT AS failures FROM dim_interventions
UNION ALL
SELECT 'dim_interventions' AS model, 'intervention_type' AS column_name, count_if(intervention_type IS NULL)::BIGINT AS failures FROM dim_interventions
UNION ALL
SELECT 'dim_interventions' AS model, 'intervention_name' AS column_name, count_if(intervention_name IS NULL)::BIGINT AS failures FROM dim_interventions
UNION ALL
SELECT 'dim_interventions' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM dim_interventions
UNION ALL
SELECT 'dim_sites' AS model, 'site_key' AS column_name, count_if(site_key IS NULL)::BIGINT AS failures FROM dim_sites
UNION ALL
SELECT 'dim_sites' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM dim_sites
UNION ALL
SELECT 'dim_sponsors' AS model, 'sponsor_key' AS column_name, count_if(sponsor_key IS NULL)::BIGINT AS failures FROM dim_sponsors
UNION ALL
SELECT 'dim_sponsors' AS model, 'sponsor_name' AS column_name, count_if(sponsor_name IS NULL)::BIGINT AS failures FROM dim_sponsors
UNION ALL
SELECT 'dim_sponsors' AS model, 'sponsor_class' AS column_name, count_if(sponsor_class IS NULL)::BIGINT AS failures FROM dim_sponsors
UNION ALL
SELECT 'dim_sponsors' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM dim_sponsors
UNION ALL
SELECT 'dim_studies' AS model, 'study_key' AS column_name, count_if(study_key IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'dim_studies' AS model, 'nct_id' AS column_name, count_if(nct_id IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'dim_studies' AS model, 'brief_title' AS column_name, count_if(brief_title IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'dim_studies' AS model, 'overall_status' AS column_name, count_if(overall_status IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'dim_studies' AS model, 'is_active' AS column_name, count_if(is_active IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'dim_studies' AS model, 'enrollment_category' AS column_name, count_if(enrollment_category IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'dim_studies' AS model, 'age_group' AS column_name, count_if(age_group IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'dim_studies' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM dim_studies
UNION ALL
SELECT 'fact_study_condition' AS model, 'study_condition_key' AS column_name, count_if(study_condition_key IS NULL)::BIGINT AS failures FROM fact_study_condition
UNION ALL
SELECT 'fact_study_condition' AS model, 'study_key' AS column_name, count_if(study_key IS NULL)::BIGINT AS failures FROM fact_study_condition
UNION ALL
SELECT 'fact_study_condition' AS model, 'condition_key' AS column_name, count_if(condition_key IS NULL)::BIGINT AS failures FROM fact_study_condition
UNION ALL
SELECT 'fact_study_condition' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM fact_study_condition
UNION ALL
SELECT 'fact_study_intervention' AS model, 'study_intervention_key' AS column_name, count_if(study_intervention_key IS NULL)::BIGINT AS failures FROM fact_study_intervention
UNION ALL
SELECT 'fact_study_intervention' AS model, 'study_key' AS column_name, count_if(study_key IS NULL)::BIGINT AS failures FROM fact_study_intervention
UNION ALL
SELECT 'fact_study_intervention' AS model, 'intervention_key' AS column_name, count_if(intervention_key IS NULL)::BIGINT AS failures FROM fact_study_intervention
UNION ALL
SELECT 'fact_study_intervention' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM fact_study_intervention
UNION ALL
SELECT 'fact_study_site' AS model, 'study_site_key' AS column_name, count_if(study_site_key IS NULL)::BIGINT AS failures FROM fact_study_site
UNION ALL
SELECT 'fact_study_site' AS model, 'study_key' AS column_name, count_if(study_key IS NULL)::BIGINT AS failures FROM fact_study_site
UNION ALL
SELECT 'fact_study_site' AS model, 'site_key' AS column_name, count_if(site_key IS NULL)::BIGINT AS failures FROM fact_study_site
UNION ALL
SELECT 'fact_study_site' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM fact_study_site
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'study_sponsor_key' AS column_name, count_if(study_sponsor_key IS NULL)::BIGINT AS failures FROM fact_study_sponsor
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'study_key' AS column_name, count_if(study_key IS NULL)::BIGINT AS failures FROM fact_study_sponsor
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'sponsor_key' AS column_name, count_if(sponsor_key IS NULL)::BIGINT AS failures FROM fact_study_sponsor
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'is_lead' AS column_name, count_if(is_lead IS NULL)::BIGINT AS failures FROM fact_study_sponsor
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'is_collaborator' AS column_name, count_if(is_collaborator IS NULL)::BIGINT AS failures FROM fact_study_sponsor
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM fact_study_sponsor
