-- Intervention dimension: latest committed row per intervention_key.
SELECT intervention_key, intervention_type, intervention_name, intervention_description, etl_created_at
FROM stg_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
