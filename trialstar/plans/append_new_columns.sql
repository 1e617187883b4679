-- Upsert of the study-site links loaded after 2025-10-05 00:00 UTC, carrying batch_id,
-- into the fact as loaded up to then: batch_id is NULL on the rows kept from before.
WITH c AS (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')),
target AS (SELECT * FROM c WHERE etl_created_at <= TIMESTAMPTZ '2025-10-05 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
delta AS (SELECT * FROM c WHERE etl_created_at > TIMESTAMPTZ '2025-10-05 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)
SELECT study_site_key, study_key, site_key, etl_created_at, NULL::BIGINT AS batch_id
FROM target WHERE study_site_key NOT IN (SELECT study_site_key FROM delta)
UNION ALL
SELECT study_site_key, study_key, site_key, etl_created_at, batch_id FROM delta
