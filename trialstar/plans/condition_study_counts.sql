-- Per condition: studies and active studies naming it.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), fc AS (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), dc AS (SELECT * FROM stg_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)
SELECT dc.condition_key, condition_name,
  count(DISTINCT ds.study_key)::BIGINT AS n_studies,
  count(DISTINCT CASE WHEN ds.is_active THEN ds.study_key END)::BIGINT AS n_active
FROM dc LEFT JOIN fc ON fc.condition_key = dc.condition_key LEFT JOIN ds ON ds.study_key = fc.study_key
GROUP BY ALL
