-- Each committed study row against the study's previous committed version.
WITH r AS (SELECT DISTINCT batch_id, study_key, etl_created_at, overall_status, enrollment_count, source_last_updated_date
           FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')),
p AS (SELECT *, lag(overall_status) OVER w AS ps, lag(enrollment_count) OVER w AS pe,
        lag(source_last_updated_date) OVER w AS pu, lag(batch_id) OVER w AS pb
      FROM r WINDOW w AS (PARTITION BY study_key ORDER BY etl_created_at, batch_id))
SELECT batch_id, study_key,
  CASE WHEN pb IS NULL THEN 'new'
       WHEN ps IS DISTINCT FROM overall_status OR pe IS DISTINCT FROM enrollment_count
            OR pu IS DISTINCT FROM source_last_updated_date THEN 'changed'
       ELSE 'unchanged' END AS change
FROM p
