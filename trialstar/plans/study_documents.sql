-- Studies with nested lists of their linked entities.
WITH sponsors AS (SELECT study_key, list({'key': sponsor_key, 'role': CASE WHEN is_lead THEN 'lead' ELSE 'collab' END, 'name': sponsor_name, 'class': sponsor_class} ORDER BY sponsor_key, CASE WHEN is_lead THEN 'lead' ELSE 'collab' END) AS sponsors
  FROM (SELECT * FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) JOIN (SELECT * FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) d USING (sponsor_key) GROUP BY study_key),
conditions AS (SELECT study_key, list({'key': condition_key, 'name': condition_name} ORDER BY condition_key) AS conditions
  FROM (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) JOIN (SELECT * FROM stg_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) d USING (condition_key) GROUP BY study_key),
interventions AS (SELECT study_key, list({'key': intervention_key, 'type': intervention_type, 'name': intervention_name} ORDER BY intervention_key) AS interventions
  FROM (SELECT * FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) JOIN (SELECT * FROM stg_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) d USING (intervention_key) GROUP BY study_key),
sites AS (SELECT study_key, list({'key': site_key, 'facility': facility_name, 'city': city, 'country': country} ORDER BY site_key) AS sites
  FROM (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) JOIN (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) d USING (site_key) GROUP BY study_key)
SELECT study_key, nct_id, brief_title, overall_status, study_type,
  coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active,
  coalesce(sponsors, []) AS sponsors, coalesce(conditions, []) AS conditions,
  coalesce(interventions, []) AS interventions, coalesce(sites, []) AS sites
FROM (SELECT * FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) LEFT JOIN sponsors USING (study_key) LEFT JOIN conditions USING (study_key)
LEFT JOIN interventions USING (study_key) LEFT JOIN sites USING (study_key)
