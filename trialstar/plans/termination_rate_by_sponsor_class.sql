-- Finished studies (completed, terminated, withdrawn; any case) per lead-sponsor class and
-- study type, with the number and share stopped early.
WITH ok AS (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS'),
ds AS (SELECT study_key, overall_status, study_type FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
fs AS (SELECT * FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
sp AS (SELECT * FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
lead AS (SELECT fs.study_key, max(sp.sponsor_class) AS lead_sponsor_class
  FROM fs LEFT JOIN sp ON fs.sponsor_key = sp.sponsor_key WHERE fs.is_lead GROUP BY fs.study_key),
f AS (SELECT lead.lead_sponsor_class, ds.study_type, upper(ds.overall_status) IN ('TERMINATED', 'WITHDRAWN') AS stopped
  FROM ds LEFT JOIN lead ON ds.study_key = lead.study_key
  WHERE upper(ds.overall_status) IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN'))
SELECT lead_sponsor_class, study_type, count(*)::BIGINT AS n_finished, count_if(stopped)::BIGINT AS n_stopped_early,
  count_if(stopped) / count(*) AS stopped_early_rate
FROM f GROUP BY lead_sponsor_class, study_type
