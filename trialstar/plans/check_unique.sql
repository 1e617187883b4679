-- The 12 uniqueness rules on the marts.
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
SELECT 'dim_conditions' AS model, 'condition_key' AS column_name, (SELECT count(*) FROM (SELECT condition_key FROM dim_conditions WHERE condition_key IS NOT NULL GROUP BY condition_key HAVING count(*) > 1))::BIGINT AS failures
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
SELECT 'fact_study_sponsor' AS model, 'study_sponsor_key' AS column_name, (SELECT count(*) FROM (SELECT study_sponsor_key FROM fact_study_sponsor WHERE study_sponsor_key IS NOT NULL GROUP BY study_sponsor_key HAVING count(*) > 1))::BIGINT AS failures
