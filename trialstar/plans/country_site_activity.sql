-- Per country: sites, studies and active studies with sites there.
WITH ds AS (SELECT study_key, nct_id, overall_status, enrollment_count, study_type, start_date, completion_date, source_last_updated_date, target_duration,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active
  FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), ft AS (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), dst AS (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
sites AS (SELECT country, count(*)::BIGINT AS n_sites FROM dst WHERE country IS NOT NULL GROUP BY country),
st AS (
  SELECT dst.country, count(DISTINCT ds.study_key)::BIGINT AS n_studies,
    count(DISTINCT CASE WHEN ds.is_active THEN ds.study_key END)::BIGINT AS n_active
  FROM dst JOIN ft USING (site_key) JOIN ds USING (study_key)
  WHERE dst.country IS NOT NULL GROUP BY dst.country)
SELECT country, n_sites, coalesce(n_studies, 0)::BIGINT AS n_studies, coalesce(n_active, 0)::BIGINT AS n_active
FROM sites LEFT JOIN st USING (country)
