-- Distinct countries with sites per study.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), ft AS (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), dst AS (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)
SELECT ds.study_key, count(DISTINCT dst.country)::BIGINT AS country_count
FROM ds LEFT JOIN ft ON ft.study_key = ds.study_key LEFT JOIN dst ON dst.site_key = ft.site_key
GROUP BY ds.study_key
