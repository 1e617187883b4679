-- Per site with active studies: how many, and their planned enrollment shared evenly over each study's sites.
WITH ok AS (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS'),
ds AS (SELECT study_key, overall_status, enrollment_count FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
ft AS (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
st AS (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
links AS (SELECT DISTINCT study_key, site_key FROM ft),
n AS (SELECT study_key, count(*) AS n_sites FROM links GROUP BY study_key),
shares AS (SELECT l.site_key, greatest(coalesce(ds.enrollment_count, 0), 0) / n.n_sites AS share
  FROM links l JOIN ds ON l.study_key = ds.study_key JOIN n ON l.study_key = n.study_key
  WHERE ds.overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')),
per_site AS (SELECT site_key, count(*)::BIGINT AS active_studies, sum(share)::DOUBLE AS planned_enrollment FROM shares GROUP BY site_key)
SELECT st.site_key, st.facility_name, st.city, st.country, active_studies, planned_enrollment
FROM st JOIN per_site ON st.site_key = per_site.site_key
