-- Per staging table and batch: rows, keys, duplicate rows and batch status.
WITH a AS (
SELECT 'stg_studies' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT study_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_studies GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_sponsors' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT sponsor_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_sponsors GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_conditions' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT condition_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_conditions GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_interventions' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT intervention_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_interventions GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_sites' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT site_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_sites GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_study_sponsors' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT study_sponsor_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_study_sponsors GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_study_conditions' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT study_condition_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_study_conditions GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_study_interventions' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT study_intervention_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_study_interventions GROUP BY ALL) GROUP BY batch_id
UNION ALL
SELECT 'stg_study_sites' AS table_name, batch_id, sum(n)::BIGINT AS n_rows, count(DISTINCT study_site_key)::BIGINT AS n_keys,
  (sum(n) - count(*))::BIGINT AS n_duplicates
FROM (SELECT *, count(*) AS n FROM stg_study_sites GROUP BY ALL) GROUP BY batch_id
)
SELECT a.table_name, a.batch_id, a.n_rows, a.n_keys, a.n_duplicates, b.status FROM a LEFT JOIN load_batches b USING (batch_id)
