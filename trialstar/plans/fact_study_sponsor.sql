-- Link fact: latest committed row of every study_sponsor_key ever loaded.
SELECT study_sponsor_key, study_key, sponsor_key, is_lead, is_collaborator, etl_created_at
FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
