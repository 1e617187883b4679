-- Link fact: latest committed row of every study_site_key ever loaded.
SELECT study_site_key, study_key, site_key, etl_created_at
FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
