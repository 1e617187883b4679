-- Committed study-site links stamped after 2025-10-05 00:00 UTC.
SELECT study_site_key, study_key, site_key, etl_created_at, batch_id FROM stg_study_sites
WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') AND etl_created_at > TIMESTAMPTZ '2025-10-05 00:00:00+00'
