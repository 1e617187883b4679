-- Staging keys that differ from the key recomputed from the row.
SELECT DISTINCT 'stg_studies' AS table_name, study_key AS stored_key, substr(md5(concat_ws('|', nct_id)), 1, 16) AS expected_key FROM stg_studies WHERE study_key IS DISTINCT FROM substr(md5(concat_ws('|', nct_id)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_sponsors' AS table_name, sponsor_key AS stored_key, substr(md5(concat_ws('|', sponsor_name)), 1, 16) AS expected_key FROM stg_sponsors WHERE sponsor_key IS DISTINCT FROM substr(md5(concat_ws('|', sponsor_name)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_conditions' AS table_name, condition_key AS stored_key, substr(md5(concat_ws('|', condition_name)), 1, 16) AS expected_key FROM stg_conditions WHERE condition_key IS DISTINCT FROM substr(md5(concat_ws('|', condition_name)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_interventions' AS table_name, intervention_key AS stored_key, substr(md5(concat_ws('|', intervention_type, intervention_name)), 1, 16) AS expected_key FROM stg_interventions WHERE intervention_key IS DISTINCT FROM substr(md5(concat_ws('|', intervention_type, intervention_name)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_sites' AS table_name, site_key AS stored_key, substr(md5(concat_ws('|', facility_name, city, country)), 1, 16) AS expected_key FROM stg_sites WHERE site_key IS DISTINCT FROM substr(md5(concat_ws('|', facility_name, city, country)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_study_sponsors' AS table_name, study_sponsor_key AS stored_key, substr(md5(concat_ws('|', study_key, sponsor_key, CASE WHEN is_lead THEN 'lead' ELSE 'collab' END)), 1, 16) AS expected_key FROM stg_study_sponsors WHERE study_sponsor_key IS DISTINCT FROM substr(md5(concat_ws('|', study_key, sponsor_key, CASE WHEN is_lead THEN 'lead' ELSE 'collab' END)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_study_conditions' AS table_name, study_condition_key AS stored_key, substr(md5(concat_ws('|', study_key, condition_key)), 1, 16) AS expected_key FROM stg_study_conditions WHERE study_condition_key IS DISTINCT FROM substr(md5(concat_ws('|', study_key, condition_key)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_study_interventions' AS table_name, study_intervention_key AS stored_key, substr(md5(concat_ws('|', study_key, intervention_key)), 1, 16) AS expected_key FROM stg_study_interventions WHERE study_intervention_key IS DISTINCT FROM substr(md5(concat_ws('|', study_key, intervention_key)), 1, 16)
UNION ALL
SELECT DISTINCT 'stg_study_sites' AS table_name, study_site_key AS stored_key, substr(md5(concat_ws('|', study_key, site_key)), 1, 16) AS expected_key FROM stg_study_sites WHERE study_site_key IS DISTINCT FROM substr(md5(concat_ws('|', study_key, site_key)), 1, 16)
