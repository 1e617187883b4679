-- Link counts per study with at least one link.
WITH fs AS (SELECT * FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), fc AS (SELECT * FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), fi AS (SELECT * FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_intervention_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), ft AS (SELECT * FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1), cnt AS (
  SELECT study_key, count_if(k = 's') AS num_sponsors, count_if(k = 'c') AS num_conditions,
         count_if(k = 'i') AS num_interventions, count_if(k = 't') AS num_sites
  FROM (SELECT study_key, 's' AS k FROM fs UNION ALL SELECT study_key, 'c' FROM fc
        UNION ALL SELECT study_key, 'i' FROM fi UNION ALL SELECT study_key, 't' FROM ft)
  GROUP BY study_key)
SELECT study_key, num_sponsors::BIGINT AS num_sponsors, num_conditions::BIGINT AS num_conditions,
  num_interventions::BIGINT AS num_interventions, num_sites::BIGINT AS num_sites FROM cnt
