-- Per staging table and committed batch: its rows.
SELECT 'stg_studies' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_sponsors' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_conditions' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_interventions' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_sites' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_study_sponsors' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_study_conditions' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_study_interventions' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
UNION ALL
SELECT 'stg_study_sites' AS table_name, batch_id, count(*)::BIGINT AS n_rows FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') GROUP BY batch_id
