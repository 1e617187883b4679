-- The ten unused sites with the most experience in each active study's conditions.
WITH s AS (SELECT * FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
a AS (SELECT study_key FROM s WHERE overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')),
t AS (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
c AS (SELECT DISTINCT study_key, condition_key FROM (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
n AS (SELECT DISTINCT study_key, site_key FROM (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
e AS (SELECT condition_key, site_key, count(*) AS n FROM c JOIN n USING (study_key) WHERE site_key IN (SELECT site_key FROM t) GROUP BY ALL),
x AS (SELECT c.study_key, e.site_key, CAST(sum(e.n) AS BIGINT) AS experience FROM a JOIN c USING (study_key) JOIN e USING (condition_key)
  WHERE NOT EXISTS (FROM n WHERE n.study_key = c.study_key AND n.site_key = e.site_key) GROUP BY ALL)
SELECT study_key, row_number() OVER (PARTITION BY study_key ORDER BY experience DESC, site_key) AS rank, site_key, experience
FROM x QUALIFY rank <= 10
