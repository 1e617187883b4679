-- Every entity with the most linked spelling of its name, and the studies linked to any spelling.
WITH sponsor_names AS (SELECT sponsor_key AS k, sponsor_name AS name, trim(regexp_replace(lower(nfc_normalize(sponsor_name)), '\s+', ' ', 'g')) AS norm, '' AS type FROM (SELECT * FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
sponsor_links AS (SELECT DISTINCT study_key, sponsor_key AS k FROM (SELECT * FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
sponsor_use AS (SELECT k, count(*) AS n FROM sponsor_links GROUP BY k),
sponsor_merged AS (SELECT 'sponsor' AS entity, k, first_value(k) OVER w AS canonical_key, first_value(name) OVER w AS canonical_name
  FROM sponsor_names LEFT JOIN sponsor_use USING (k) WINDOW w AS (PARTITION BY norm, type ORDER BY coalesce(n, 0) DESC, k)),
sponsor_studies AS (SELECT canonical_key, count(DISTINCT study_key) AS n_studies FROM sponsor_merged JOIN sponsor_links USING (k) GROUP BY canonical_key),
condition_names AS (SELECT condition_key AS k, condition_name AS name, trim(regexp_replace(lower(nfc_normalize(condition_name)), '\s+', ' ', 'g')) AS norm, '' AS type FROM (SELECT * FROM stg_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
condition_links AS (SELECT DISTINCT study_key, condition_key AS k FROM (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
condition_use AS (SELECT k, count(*) AS n FROM condition_links GROUP BY k),
condition_merged AS (SELECT 'condition' AS entity, k, first_value(k) OVER w AS canonical_key, first_value(name) OVER w AS canonical_name
  FROM condition_names LEFT JOIN condition_use USING (k) WINDOW w AS (PARTITION BY norm, type ORDER BY coalesce(n, 0) DESC, k)),
condition_studies AS (SELECT canonical_key, count(DISTINCT study_key) AS n_studies FROM condition_merged JOIN condition_links USING (k) GROUP BY canonical_key),
intervention_names AS (SELECT intervention_key AS k, intervention_name AS name, trim(regexp_replace(lower(nfc_normalize(intervention_name)), '\s+', ' ', 'g')) AS norm, intervention_type AS type FROM (SELECT * FROM stg_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
intervention_links AS (SELECT DISTINCT study_key, intervention_key AS k FROM (SELECT * FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
intervention_use AS (SELECT k, count(*) AS n FROM intervention_links GROUP BY k),
intervention_merged AS (SELECT 'intervention' AS entity, k, first_value(k) OVER w AS canonical_key, first_value(name) OVER w AS canonical_name
  FROM intervention_names LEFT JOIN intervention_use USING (k) WINDOW w AS (PARTITION BY norm, type ORDER BY coalesce(n, 0) DESC, k)),
intervention_studies AS (SELECT canonical_key, count(DISTINCT study_key) AS n_studies FROM intervention_merged JOIN intervention_links USING (k) GROUP BY canonical_key)
SELECT entity, k AS entity_key, canonical_key, canonical_name, coalesce(n_studies, 0)::BIGINT AS n_studies FROM sponsor_merged LEFT JOIN sponsor_studies USING (canonical_key)
UNION ALL SELECT entity, k AS entity_key, canonical_key, canonical_name, coalesce(n_studies, 0)::BIGINT AS n_studies FROM condition_merged LEFT JOIN condition_studies USING (canonical_key)
UNION ALL SELECT entity, k AS entity_key, canonical_key, canonical_name, coalesce(n_studies, 0)::BIGINT AS n_studies FROM intervention_merged LEFT JOIN intervention_studies USING (canonical_key)
