-- Per sponsor: led, collaborated and active led studies.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), fs AS (SELECT * FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), dsp AS (SELECT * FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)
SELECT dsp.sponsor_key, sponsor_name, sponsor_class,
  count(DISTINCT CASE WHEN fs.is_lead THEN ds.study_key END)::BIGINT AS lead_studies,
  count(DISTINCT CASE WHEN fs.is_collaborator THEN ds.study_key END)::BIGINT AS collab_studies,
  count(DISTINCT CASE WHEN fs.is_lead AND ds.is_active THEN ds.study_key END)::BIGINT AS active_lead_studies
FROM dsp LEFT JOIN fs ON fs.sponsor_key = dsp.sponsor_key LEFT JOIN ds ON ds.study_key = fs.study_key
GROUP BY ALL
