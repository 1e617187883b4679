-- Condition dimension: latest committed row per condition_key.
SELECT condition_key, condition_name, etl_created_at
FROM stg_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
