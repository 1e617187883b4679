-- Studies breaking the documented link cardinalities.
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
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), leads AS (SELECT study_key, count(*) AS n FROM fact_study_sponsor WHERE is_lead GROUP BY study_key),
conds AS (SELECT study_key, count(*) AS n FROM fact_study_condition GROUP BY study_key),
ints AS (SELECT study_key, count(*) AS n FROM fact_study_intervention GROUP BY study_key),
s AS (SELECT d.study_key, d.study_type, coalesce(leads.n, 0) AS leads, coalesce(conds.n, 0) AS conditions, coalesce(ints.n, 0) AS interventions
      FROM dim_studies d LEFT JOIN leads USING (study_key) LEFT JOIN conds USING (study_key) LEFT JOIN ints USING (study_key))
SELECT study_key, 'one_lead' AS rule, leads::BIGINT AS observed FROM s WHERE leads <> 1
UNION ALL SELECT study_key, 'has_condition', conditions::BIGINT FROM s WHERE conditions = 0
UNION ALL SELECT study_key, 'has_intervention', interventions::BIGINT FROM s WHERE study_type = 'INTERVENTIONAL' AND interventions = 0
