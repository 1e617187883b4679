-- From every place and condition studied there, the distance to the nearest place with an active study of it.
WITH s AS (SELECT * FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
a AS (SELECT study_key FROM s WHERE overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')),
t AS (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
c AS (SELECT DISTINCT study_key, condition_key FROM (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
n AS (SELECT DISTINCT study_key, site_key FROM (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1)),
p AS (SELECT site_key, latitude AS lat, longitude AS lon FROM t WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
l AS (SELECT site_key, condition_key, bool_or(study_key IN (SELECT study_key FROM a)) AS serves FROM c JOIN n USING (study_key) GROUP BY ALL),
k AS (SELECT * FROM l JOIN p USING (site_key)),
d AS (SELECT x.site_key, x.condition_key, y.site_key AS other, CASE WHEN x.site_key = y.site_key THEN 0 ELSE
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2)
    + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2)))) END AS km
  FROM k x LEFT JOIN k y ON y.condition_key = x.condition_key AND y.serves)
SELECT site_key, condition_key, min(CASE WHEN other IS NOT NULL THEN km END) AS distance_km,
  min(other) FILTER (other IS NOT NULL AND km <= least_km + 1e-6) AS nearest_site_key
FROM (SELECT *, min(km) OVER (PARTITION BY site_key, condition_key) AS least_km FROM d)
GROUP BY site_key, condition_key
