-- Link fact: latest committed row of every study_intervention_key ever loaded.
SELECT study_intervention_key, study_key, intervention_key, etl_created_at
FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY study_intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
