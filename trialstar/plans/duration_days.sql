-- Target follow-up duration in days.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
t AS (SELECT study_key, target_duration,
  regexp_extract(lower(trim(target_duration, E' \t\n\r\x0B\f')), '^([0-9]+) +(day|week|month|year)s?$', ['n', 'u']) AS m FROM ds)
SELECT study_key, target_duration,
  CAST(try_cast(nullif(m.n, '') AS INTEGER) * CASE m.u WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 WHEN 'year' THEN 365 END AS INTEGER) AS duration_days
FROM t
