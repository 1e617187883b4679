-- Site dimension with latitude and longitude kept.
SELECT site_key, facility_name, city, state AS site_state, zip, country, latitude, longitude, etl_created_at
FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1
