-- Committed study rows older than an update date loaded in an earlier batch.
WITH r AS (SELECT batch_id, study_key, etl_created_at,
             CASE WHEN regexp_full_match(source_last_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(source_last_updated_date AS DATE) END AS update_date
           FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')),
p AS (SELECT a.batch_id, a.study_key, a.update_date,
        (SELECT max(b.update_date) FROM r b WHERE b.study_key = a.study_key AND b.etl_created_at < a.etl_created_at) AS prior_update_date
      FROM r a)
SELECT DISTINCT batch_id, study_key, update_date, prior_update_date FROM p WHERE update_date < prior_update_date
