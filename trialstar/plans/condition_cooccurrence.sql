-- Condition pairs named together by at least two studies.
WITH fc AS (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
l AS (SELECT DISTINCT study_key, condition_key FROM fc)
SELECT a.condition_key AS condition_key_a, b.condition_key AS condition_key_b, count(*)::BIGINT AS n_studies
FROM l a JOIN l b ON a.study_key = b.study_key AND a.condition_key < b.condition_key
GROUP BY ALL HAVING count(*) >= 2
