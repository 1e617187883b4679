-- Active studies not updated for over a year before 2025-10-31.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
u AS (SELECT *, CASE WHEN regexp_full_match(source_last_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_cast(source_last_updated_date AS DATE) END AS last_update_date FROM ds)
SELECT study_key, nct_id, overall_status, last_update_date,
  CAST(DATE '2025-10-31' - last_update_date AS INTEGER) AS days_since_update
FROM u WHERE is_active AND last_update_date < DATE '2025-10-31' - INTERVAL 365 DAY
