-- Equal-weight average of site, intervention and collaborator link counts.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), fs AS (SELECT * FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), fi AS (SELECT * FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), ft AS (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
n AS (SELECT ds.study_key,
  (SELECT count(*) FROM ft WHERE ft.study_key = ds.study_key)::BIGINT AS num_sites,
  (SELECT count(*) FROM fi WHERE fi.study_key = ds.study_key)::BIGINT AS num_interventions,
  (SELECT count(*) FROM fs WHERE fs.study_key = ds.study_key AND fs.is_collaborator)::BIGINT AS num_collaborators
  FROM ds)
SELECT *, (num_sites + num_interventions + num_collaborators) / 3.0 AS complexity_score FROM n
