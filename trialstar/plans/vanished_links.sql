-- Links of the facts that are not in the last committed load of their study.
WITH b AS (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS'),
l AS (
  SELECT 'sponsor' AS link_type, study_sponsor_key AS link_key, study_key, sponsor_key AS entity_key, etl_created_at, batch_id FROM stg_study_sponsors
  UNION ALL SELECT 'condition', study_condition_key, study_key, condition_key, etl_created_at, batch_id FROM stg_study_conditions
  UNION ALL SELECT 'intervention', study_intervention_key, study_key, intervention_key, etl_created_at, batch_id FROM stg_study_interventions
  UNION ALL SELECT 'site', study_site_key, study_key, site_key, etl_created_at, batch_id FROM stg_study_sites),
c AS (SELECT * FROM l WHERE batch_id IN (FROM b)),
loads AS (
  SELECT DISTINCT study_key, etl_created_at, batch_id FROM c
  UNION SELECT study_key, etl_created_at, batch_id FROM stg_studies WHERE batch_id IN (FROM b)),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY link_type, link_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)
SELECT link_type, link_key, f.study_key, entity_key, f.etl_created_at AS last_seen,
  (SELECT min(n.etl_created_at) FROM loads n WHERE n.study_key = f.study_key
     AND (n.etl_created_at, n.batch_id) > (f.etl_created_at, f.batch_id)) AS gone_since
FROM f WHERE EXISTS (SELECT 1 FROM loads n WHERE n.study_key = f.study_key
  AND (n.etl_created_at, n.batch_id) > (f.etl_created_at, f.batch_id))
