-- Whole months between the parsed start and completion months.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
p AS (SELECT study_key,
  CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(start_date || '-01' AS DATE) END AS s,
  CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(completion_date || '-01' AS DATE) END AS c
  FROM ds)
SELECT study_key, CAST((year(c) * 12 + month(c)) - (year(s) * 12 + month(s)) AS INTEGER) AS planned_duration_months FROM p
