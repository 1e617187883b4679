-- Pairs of active studies that share a condition and a country and admit the same patients.
WITH s AS (SELECT * FROM (SELECT * FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)
  WHERE overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')),
c AS (SELECT DISTINCT study_key, condition_key FROM (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) WHERE study_key IN (SELECT study_key FROM s)),
t AS (SELECT site_key, country FROM (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) WHERE country IS NOT NULL),
n AS (SELECT DISTINCT study_key, country FROM (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1) JOIN t USING (site_key) WHERE study_key IN (SELECT study_key FROM s)),
pc AS (SELECT a.study_key AS a, b.study_key AS b, count(*) AS n_conditions FROM c a JOIN c b ON a.condition_key = b.condition_key AND a.study_key < b.study_key GROUP BY ALL),
pn AS (SELECT a.study_key AS a, b.study_key AS b, count(*) AS n_countries FROM n a JOIN n b ON a.country = b.country AND a.study_key < b.study_key GROUP BY ALL)
SELECT a AS study_key_a, b AS study_key_b, n_conditions, n_countries FROM pc JOIN pn USING (a, b)
JOIN s x ON x.study_key = a JOIN s y ON y.study_key = b
WHERE coalesce(x.minimum_age_years <= y.maximum_age_years, true) AND coalesce(y.minimum_age_years <= x.maximum_age_years, true)
  AND NOT coalesce(x.sex = 'MALE' AND y.sex = 'FEMALE' OR x.sex = 'FEMALE' AND y.sex = 'MALE', false)
