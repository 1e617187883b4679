-- Studies started per month and study type.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
m AS (SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(start_date || '-01' AS DATE) END AS start_month FROM ds)
SELECT start_month, study_type, count(*)::BIGINT AS n_studies, count_if(is_active)::BIGINT AS n_active,
  sum(enrollment_count)::BIGINT AS total_enrollment
FROM m WHERE start_month IS NOT NULL GROUP BY ALL
