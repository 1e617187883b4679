-- All 73 declared rules with their failure counts.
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
SELECT model, 'not_null' AS "check", column_name, failures FROM (SELECT 'dim_conditions' AS model, 'condition_key' AS column_name, count_if(condition_key IS NULL)::BIGINT AS failures FROM dim_conditions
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
SELECT 'fact_study_sponsor' AS model, 'etl_created_at' AS column_name, count_if(etl_created_at IS NULL)::BIGINT AS failures FROM fact_study_sponsor)
UNION ALL
SELECT model, 'unique', column_name, failures FROM (SELECT 'dim_conditions' AS model, 'condition_key' AS column_name, (SELECT count(*) FROM (SELECT condition_key FROM dim_conditions WHERE condition_key IS NOT NULL GROUP BY condition_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'dim_conditions' AS model, 'condition_name' AS column_name, (SELECT count(*) FROM (SELECT condition_name FROM dim_conditions WHERE condition_name IS NOT NULL GROUP BY condition_name HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'dim_interventions' AS model, 'intervention_key' AS column_name, (SELECT count(*) FROM (SELECT intervention_key FROM dim_interventions WHERE intervention_key IS NOT NULL GROUP BY intervention_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'dim_sites' AS model, 'site_key' AS column_name, (SELECT count(*) FROM (SELECT site_key FROM dim_sites WHERE site_key IS NOT NULL GROUP BY site_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'dim_sponsors' AS model, 'sponsor_key' AS column_name, (SELECT count(*) FROM (SELECT sponsor_key FROM dim_sponsors WHERE sponsor_key IS NOT NULL GROUP BY sponsor_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'dim_sponsors' AS model, 'sponsor_name' AS column_name, (SELECT count(*) FROM (SELECT sponsor_name FROM dim_sponsors WHERE sponsor_name IS NOT NULL GROUP BY sponsor_name HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'study_key' AS column_name, (SELECT count(*) FROM (SELECT study_key FROM dim_studies WHERE study_key IS NOT NULL GROUP BY study_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'nct_id' AS column_name, (SELECT count(*) FROM (SELECT nct_id FROM dim_studies WHERE nct_id IS NOT NULL GROUP BY nct_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_condition' AS model, 'study_condition_key' AS column_name, (SELECT count(*) FROM (SELECT study_condition_key FROM fact_study_condition WHERE study_condition_key IS NOT NULL GROUP BY study_condition_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_intervention' AS model, 'study_intervention_key' AS column_name, (SELECT count(*) FROM (SELECT study_intervention_key FROM fact_study_intervention WHERE study_intervention_key IS NOT NULL GROUP BY study_intervention_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_site' AS model, 'study_site_key' AS column_name, (SELECT count(*) FROM (SELECT study_site_key FROM fact_study_site WHERE study_site_key IS NOT NULL GROUP BY study_site_key HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'study_sponsor_key' AS column_name, (SELECT count(*) FROM (SELECT study_sponsor_key FROM fact_study_sponsor WHERE study_sponsor_key IS NOT NULL GROUP BY study_sponsor_key HAVING count(*) > 1))::BIGINT AS failures)
UNION ALL
SELECT model, 'accepted_values', column_name, failures FROM (SELECT 'dim_sponsors' AS model, 'sponsor_class' AS column_name, (SELECT count(DISTINCT CAST(sponsor_class AS VARCHAR)) FROM dim_sponsors WHERE sponsor_class IS NOT NULL AND CAST(sponsor_class AS VARCHAR) NOT IN ('INDUSTRY', 'NIH', 'FED', 'OTHER_GOV', 'NETWORK', 'OTHER', 'INDIV'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'overall_status' AS column_name, (SELECT count(DISTINCT CAST(overall_status AS VARCHAR)) FROM dim_studies WHERE overall_status IS NOT NULL AND CAST(overall_status AS VARCHAR) NOT IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION', 'COMPLETED', 'SUSPENDED', 'TERMINATED', 'WITHDRAWN', 'NOT_YET_RECRUITING', 'AVAILABLE', 'NO_LONGER_AVAILABLE', 'TEMPORARILY_NOT_AVAILABLE', 'APPROVED_FOR_MARKETING', 'WITHHELD', 'UNKNOWN'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'is_active' AS column_name, (SELECT count(DISTINCT CAST(is_active AS VARCHAR)) FROM dim_studies WHERE is_active IS NOT NULL AND CAST(is_active AS VARCHAR) NOT IN ('true', 'false'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'study_type' AS column_name, (SELECT count(DISTINCT CAST(study_type AS VARCHAR)) FROM dim_studies WHERE study_type IS NOT NULL AND CAST(study_type AS VARCHAR) NOT IN ('INTERVENTIONAL', 'OBSERVATIONAL', 'EXPANDED_ACCESS', 'OBSERVATIONAL_PATIENT_REGISTRY'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'allocation' AS column_name, (SELECT count(DISTINCT CAST(allocation AS VARCHAR)) FROM dim_studies WHERE allocation IS NOT NULL AND CAST(allocation AS VARCHAR) NOT IN ('RANDOMIZED', 'NON_RANDOMIZED', 'NA', 'N/A'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'intervention_model' AS column_name, (SELECT count(DISTINCT CAST(intervention_model AS VARCHAR)) FROM dim_studies WHERE intervention_model IS NOT NULL AND CAST(intervention_model AS VARCHAR) NOT IN ('SINGLE_GROUP', 'PARALLEL', 'CROSSOVER', 'FACTORIAL', 'SEQUENTIAL'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'enrollment_category' AS column_name, (SELECT count(DISTINCT CAST(enrollment_category AS VARCHAR)) FROM dim_studies WHERE enrollment_category IS NOT NULL AND CAST(enrollment_category AS VARCHAR) NOT IN ('Small', 'Medium', 'Large', 'Unknown'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'age_group' AS column_name, (SELECT count(DISTINCT CAST(age_group AS VARCHAR)) FROM dim_studies WHERE age_group IS NOT NULL AND CAST(age_group AS VARCHAR) NOT IN ('Pediatric', 'Adults', 'Seniors', 'All Ages'))::BIGINT AS failures
UNION ALL
SELECT 'dim_studies' AS model, 'sex' AS column_name, (SELECT count(DISTINCT CAST(sex AS VARCHAR)) FROM dim_studies WHERE sex IS NOT NULL AND CAST(sex AS VARCHAR) NOT IN ('ALL', 'FEMALE', 'MALE'))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'is_lead' AS column_name, (SELECT count(DISTINCT CAST(is_lead AS VARCHAR)) FROM fact_study_sponsor WHERE is_lead IS NOT NULL AND CAST(is_lead AS VARCHAR) NOT IN ('true', 'false'))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'is_collaborator' AS column_name, (SELECT count(DISTINCT CAST(is_collaborator AS VARCHAR)) FROM fact_study_sponsor WHERE is_collaborator IS NOT NULL AND CAST(is_collaborator AS VARCHAR) NOT IN ('true', 'false'))::BIGINT AS failures)
UNION ALL
SELECT model, 'relationships', column_name, failures FROM (SELECT 'fact_study_condition' AS model, 'condition_key' AS column_name, 'dim_conditions' AS parent, (SELECT count(*) FROM fact_study_condition WHERE condition_key IS NOT NULL AND condition_key NOT IN (SELECT condition_key FROM dim_conditions WHERE condition_key IS NOT NULL))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_condition' AS model, 'study_key' AS column_name, 'dim_studies' AS parent, (SELECT count(*) FROM fact_study_condition WHERE study_key IS NOT NULL AND study_key NOT IN (SELECT study_key FROM dim_studies WHERE study_key IS NOT NULL))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_intervention' AS model, 'intervention_key' AS column_name, 'dim_interventions' AS parent, (SELECT count(*) FROM fact_study_intervention WHERE intervention_key IS NOT NULL AND intervention_key NOT IN (SELECT intervention_key FROM dim_interventions WHERE intervention_key IS NOT NULL))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_intervention' AS model, 'study_key' AS column_name, 'dim_studies' AS parent, (SELECT count(*) FROM fact_study_intervention WHERE study_key IS NOT NULL AND study_key NOT IN (SELECT study_key FROM dim_studies WHERE study_key IS NOT NULL))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_site' AS model, 'site_key' AS column_name, 'dim_sites' AS parent, (SELECT count(*) FROM fact_study_site WHERE site_key IS NOT NULL AND site_key NOT IN (SELECT site_key FROM dim_sites WHERE site_key IS NOT NULL))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_site' AS model, 'study_key' AS column_name, 'dim_studies' AS parent, (SELECT count(*) FROM fact_study_site WHERE study_key IS NOT NULL AND study_key NOT IN (SELECT study_key FROM dim_studies WHERE study_key IS NOT NULL))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'sponsor_key' AS column_name, 'dim_sponsors' AS parent, (SELECT count(*) FROM fact_study_sponsor WHERE sponsor_key IS NOT NULL AND sponsor_key NOT IN (SELECT sponsor_key FROM dim_sponsors WHERE sponsor_key IS NOT NULL))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_sponsor' AS model, 'study_key' AS column_name, 'dim_studies' AS parent, (SELECT count(*) FROM fact_study_sponsor WHERE study_key IS NOT NULL AND study_key NOT IN (SELECT study_key FROM dim_studies WHERE study_key IS NOT NULL))::BIGINT AS failures)
UNION ALL
SELECT model, 'unique_combination_of_columns', columns, failures FROM (SELECT 'fact_study_condition' AS model, 'study_key,condition_key' AS columns, (SELECT count(*) FROM (SELECT study_key, condition_key FROM fact_study_condition GROUP BY ALL HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_intervention' AS model, 'study_key,intervention_key' AS columns, (SELECT count(*) FROM (SELECT study_key, intervention_key FROM fact_study_intervention GROUP BY ALL HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'fact_study_site' AS model, 'study_key,site_key' AS columns, (SELECT count(*) FROM (SELECT study_key, site_key FROM fact_study_site GROUP BY ALL HAVING count(*) > 1))::BIGINT AS failures)
