-- One study snapshot per load date, as of the last committed batch of that date.
WITH cuts AS (
  SELECT CAST(timezone('UTC', etl_created_at) AS DATE) AS d, etl_created_at AS cut_ts, batch_id AS cut_batch
  FROM (SELECT DISTINCT etl_created_at, batch_id FROM (
          SELECT etl_created_at, batch_id FROM stg_studies UNION ALL SELECT etl_created_at, batch_id FROM stg_study_sponsors
          UNION ALL SELECT etl_created_at, batch_id FROM stg_study_conditions
          UNION ALL SELECT etl_created_at, batch_id FROM stg_study_interventions
          UNION ALL SELECT etl_created_at, batch_id FROM stg_study_sites) WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS'))
  QUALIFY row_number() OVER (PARTITION BY CAST(timezone('UTC', etl_created_at) AS DATE) ORDER BY etl_created_at DESC, batch_id DESC) = 1),
asof_studies AS (
  SELECT c.d, c.cut_ts, s.study_key, s.overall_status, s.enrollment_count FROM cuts c JOIN stg_studies s
    ON s.etl_created_at < c.cut_ts OR (s.etl_created_at = c.cut_ts AND s.batch_id <= c.cut_batch)
  WHERE s.batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY c.d, s.study_key ORDER BY s.etl_created_at DESC, s.batch_id DESC) = 1),
links AS (
  SELECT d, study_key, k FROM (
    SELECT c.d, l.study_key, 's' AS k, l.study_sponsor_key AS lk, l.etl_created_at, l.batch_id FROM cuts c JOIN stg_study_sponsors l
      ON l.etl_created_at < c.cut_ts OR (l.etl_created_at = c.cut_ts AND l.batch_id <= c.cut_batch) WHERE l.batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
    UNION ALL
    SELECT c.d, l.study_key, 'c', l.study_condition_key, l.etl_created_at, l.batch_id FROM cuts c JOIN stg_study_conditions l
      ON l.etl_created_at < c.cut_ts OR (l.etl_created_at = c.cut_ts AND l.batch_id <= c.cut_batch) WHERE l.batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
    UNION ALL
    SELECT c.d, l.study_key, 'i', l.study_intervention_key, l.etl_created_at, l.batch_id FROM cuts c JOIN stg_study_interventions l
      ON l.etl_created_at < c.cut_ts OR (l.etl_created_at = c.cut_ts AND l.batch_id <= c.cut_batch) WHERE l.batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
    UNION ALL
    SELECT c.d, l.study_key, 't', l.study_site_key, l.etl_created_at, l.batch_id FROM cuts c JOIN stg_study_sites l
      ON l.etl_created_at < c.cut_ts OR (l.etl_created_at = c.cut_ts AND l.batch_id <= c.cut_batch) WHERE l.batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS'))
  QUALIFY row_number() OVER (PARTITION BY d, k, lk ORDER BY etl_created_at DESC, batch_id DESC) = 1),
cnt AS (SELECT d, study_key, count_if(k = 's') AS ns, count_if(k = 'c') AS nc, count_if(k = 'i') AS ni, count_if(k = 't') AS nt
        FROM links GROUP BY d, study_key),
hist AS (
  SELECT md5(strftime(a.d, '%Y-%m-%d') || '|' || a.study_key) AS snapshot_key,
    CAST(strftime(a.d, '%Y%m%d') AS INTEGER) AS snapshot_date_key, a.study_key, overall_status, enrollment_count,
    coalesce(ns, 0)::BIGINT AS num_sponsors, coalesce(nc, 0)::BIGINT AS num_conditions,
    coalesce(ni, 0)::BIGINT AS num_interventions, coalesce(nt, 0)::BIGINT AS num_sites,
    coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active,
    a.cut_ts AS created_at
  FROM asof_studies a LEFT JOIN cnt ON cnt.d = a.d AND cnt.study_key = a.study_key)
SELECT * FROM hist
