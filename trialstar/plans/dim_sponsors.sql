-- Sponsor dimension: latest committed row per sponsor_key.
SELECT sponsor_key, sponsor_name, sponsor_class, etl_created_at
FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
