-- Keys in the links without a row of their own, and what the landed records hold of them.
WITH refs AS (SELECT DISTINCT 'sponsor' AS entity, sponsor_key AS entity_key, study_key, study_sponsor_key AS link FROM stg_study_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  UNION ALL SELECT DISTINCT 'condition' AS entity, condition_key AS entity_key, study_key, study_condition_key AS link FROM stg_study_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  UNION ALL SELECT DISTINCT 'intervention' AS entity, intervention_key AS entity_key, study_key, study_intervention_key AS link FROM stg_study_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  UNION ALL SELECT DISTINCT 'site' AS entity, site_key AS entity_key, study_key, study_site_key AS link FROM stg_study_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')),
keys AS (SELECT entity, entity_key, count(*) AS n_links FROM (SELECT entity, entity_key FROM refs UNION ALL SELECT 'study', study_key FROM refs) GROUP BY ALL),
held AS (SELECT 'study' AS entity, study_key AS entity_key FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  UNION ALL SELECT 'sponsor', sponsor_key FROM stg_sponsors WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  UNION ALL SELECT 'condition', condition_key FROM stg_conditions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  UNION ALL SELECT 'intervention', intervention_key FROM stg_interventions WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  UNION ALL SELECT 'site', site_key FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')),
landed AS (SELECT 'study' AS entity, study_key AS entity_key, nct_id AS name FROM (
WITH rec AS (
  SELECT ingest_date, run_id, page_no, pos, fetched_at,
    CASE WHEN studies IS NOT NULL THEN CAST(to_json(studies.protocolSection) AS VARCHAR)
         WHEN protocol_json IS NULL OR protocol_json = '' THEN NULL
         WHEN NOT json_valid(protocol_json) THEN NULL
         WHEN json_type(protocol_json) = 'OBJECT' THEN protocol_json END AS p
  FROM registry_pages),
v AS (
  SELECT *, json_extract_string(p, '$.identificationModule.nctId') AS nct_id,
    substr(md5(json_extract_string(p, '$.identificationModule.nctId')), 1, 16) AS study_key
  FROM rec WHERE json_extract_string(p, '$.identificationModule.nctId') <> '')
SELECT study_key, nct_id,
  json_extract_string(p, '$.identificationModule.briefTitle') AS brief_title,
  json_extract_string(p, '$.identificationModule.officialTitle') AS official_title,
  json_extract_string(p, '$.identificationModule.acronym') AS acronym,
  json_extract_string(p, '$.identificationModule.orgStudyIdInfo.id') AS org_study_id,
  json_extract_string(p, '$.descriptionModule.briefSummary') AS brief_summary,
  json_extract_string(p, '$.descriptionModule.detailedDescription') AS detailed_description,
  json_extract_string(p, '$.statusModule.overallStatus') AS overall_status,
  json_extract_string(p, '$.statusModule.statusVerifiedDate') AS status_verified_date,
  json_extract_string(p, '$.statusModule.startDateStruct.date') AS start_date,
  json_extract_string(p, '$.statusModule.startDateStruct.type') AS start_date_type,
  json_extract_string(p, '$.statusModule.completionDateStruct.date') AS completion_date,
  json_extract_string(p, '$.statusModule.completionDateStruct.type') AS completion_date_type,
  json_extract_string(p, '$.statusModule.primaryCompletionDateStruct.date') AS primary_completion_date,
  json_extract_string(p, '$.statusModule.primaryCompletionDateStruct.type') AS primary_completion_date_type,
  json_extract_string(p, '$.statusModule.whyStopped') AS why_stopped,
  try_cast(json_extract_string(p, '$.statusModule.expandedAccessInfo.hasExpandedAccess') AS BOOLEAN) AS has_expanded_access,
  json_extract_string(p, '$.statusModule.lastUpdatePostDateStruct.date') AS source_last_updated_date,
  json_extract_string(p, '$.statusModule.lastUpdatePostDateStruct.type') AS source_last_updated_date_type,
  json_extract_string(p, '$.designModule.studyType') AS study_type,
  CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.designModule.enrollmentInfo.count')), '-?[0-9]+(\.0*)?') THEN CAST(regexp_extract(trim(json_extract_string(p, '$.designModule.enrollmentInfo.count')), '^-?[0-9]+') AS BIGINT) END AS enrollment_count,
  json_extract_string(p, '$.designModule.enrollmentInfo.type') AS enrollment_type,
  json_extract_string(p, '$.designModule.designInfo.allocation') AS allocation,
  json_extract_string(p, '$.designModule.designInfo.interventionModel') AS intervention_model,
  json_extract_string(p, '$.designModule.designInfo.primaryPurpose') AS primary_purpose,
  json_extract_string(p, '$.designModule.designInfo.maskingInfo.masking') AS masking,
  json_extract_string(p, '$.designModule.designInfo.maskingInfo.maskingDescription') AS masking_description,
  try_cast(json_extract_string(p, '$.designModule.patientRegistry') AS BOOLEAN) AS patient_registry,
  json_extract_string(p, '$.designModule.targetDuration') AS target_duration,
  json_extract_string(p, '$.eligibilityModule.eligibilityCriteria') AS eligibility_criteria,
  try_cast(json_extract_string(p, '$.eligibilityModule.healthyVolunteers') AS BOOLEAN) AS healthy_volunteers,
  json_extract_string(p, '$.eligibilityModule.sex') AS sex,
  try_cast(nullif(regexp_extract(json_extract_string(p, '$.eligibilityModule.minimumAge'), '^\s*([+-]?[0-9]+)(\s|$)', 1), '') AS INTEGER) AS minimum_age_years,
  try_cast(nullif(regexp_extract(json_extract_string(p, '$.eligibilityModule.maximumAge'), '^\s*([+-]?[0-9]+)(\s|$)', 1), '') AS INTEGER) AS maximum_age_years,
  try_cast(json_extract_string(p, '$.oversightModule.oversightHasDmc') AS BOOLEAN) AS has_dmc,
  try_cast(json_extract_string(p, '$.oversightModule.isFdaRegulatedDrug') AS BOOLEAN) AS is_fda_regulated_drug,
  try_cast(json_extract_string(p, '$.oversightModule.isFdaRegulatedDevice') AS BOOLEAN) AS is_fda_regulated_device,
  TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at
FROM v
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY ingest_date, run_id, page_no, pos) = 1)
  UNION ALL SELECT 'sponsor', sponsor_key, sponsor_name FROM (
WITH rec AS (
  SELECT ingest_date, run_id, page_no, pos, fetched_at,
    CASE WHEN studies IS NOT NULL THEN CAST(to_json(studies.protocolSection) AS VARCHAR)
         WHEN protocol_json IS NULL OR protocol_json = '' THEN NULL
         WHEN NOT json_valid(protocol_json) THEN NULL
         WHEN json_type(protocol_json) = 'OBJECT' THEN protocol_json END AS p
  FROM registry_pages),
v AS (
  SELECT *, json_extract_string(p, '$.identificationModule.nctId') AS nct_id,
    substr(md5(json_extract_string(p, '$.identificationModule.nctId')), 1, 16) AS study_key
  FROM rec WHERE json_extract_string(p, '$.identificationModule.nctId') <> ''), sp AS (
  SELECT ingest_date, run_id, page_no, pos, study_key, 0 AS elem_pos,
    json_extract_string(p, '$.sponsorCollaboratorsModule.leadSponsor.name') AS sponsor_name,
    json_extract_string(p, '$.sponsorCollaboratorsModule.leadSponsor.class') AS sponsor_class, 'lead' AS role
  FROM v WHERE json_extract_string(p, '$.sponsorCollaboratorsModule.leadSponsor.name') <> ''
  UNION ALL
  SELECT ingest_date, run_id, page_no, pos, study_key, i AS elem_pos, json_extract_string(c, '$.name'), json_extract_string(c, '$.class'), 'collab'
  FROM (SELECT *, unnest(l) AS c, generate_subscripts(l, 1) AS i
        FROM (SELECT *, json_extract(p, '$.sponsorCollaboratorsModule.collaborators[*]') AS l FROM v
              WHERE json_extract_string(p, '$.sponsorCollaboratorsModule.leadSponsor.name') <> ''))
  WHERE json_extract_string(c, '$.name') <> ''),
sk AS (SELECT *, substr(md5(sponsor_name), 1, 16) AS sponsor_key FROM sp)
SELECT sponsor_key, sponsor_name, sponsor_class, TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at FROM sk
QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY ingest_date, run_id, page_no, pos, elem_pos) = 1)
  UNION ALL SELECT 'condition', condition_key, condition_name FROM (
WITH rec AS (
  SELECT ingest_date, run_id, page_no, pos, fetched_at,
    CASE WHEN studies IS NOT NULL THEN CAST(to_json(studies.protocolSection) AS VARCHAR)
         WHEN protocol_json IS NULL OR protocol_json = '' THEN NULL
         WHEN NOT json_valid(protocol_json) THEN NULL
         WHEN json_type(protocol_json) = 'OBJECT' THEN protocol_json END AS p
  FROM registry_pages),
v AS (
  SELECT *, json_extract_string(p, '$.identificationModule.nctId') AS nct_id,
    substr(md5(json_extract_string(p, '$.identificationModule.nctId')), 1, 16) AS study_key
  FROM rec WHERE json_extract_string(p, '$.identificationModule.nctId') <> ''), el AS (
  SELECT ingest_date, run_id, page_no, pos, study_key, i AS elem_pos, c
  FROM (SELECT *, unnest(l) AS c, generate_subscripts(l, 1) AS i
        FROM (SELECT *, json_extract(p, '$.conditionsModule.conditions[*]') AS l FROM v))),
cn AS (SELECT *, json_extract_string(c, '$') AS condition_name FROM el WHERE json_extract_string(c, '$') <> '')
SELECT DISTINCT substr(md5(condition_name), 1, 16) AS condition_key, condition_name, TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at FROM cn)
  UNION ALL SELECT 'intervention', intervention_key, intervention_name FROM (
WITH rec AS (
  SELECT ingest_date, run_id, page_no, pos, fetched_at,
    CASE WHEN studies IS NOT NULL THEN CAST(to_json(studies.protocolSection) AS VARCHAR)
         WHEN protocol_json IS NULL OR protocol_json = '' THEN NULL
         WHEN NOT json_valid(protocol_json) THEN NULL
         WHEN json_type(protocol_json) = 'OBJECT' THEN protocol_json END AS p
  FROM registry_pages),
v AS (
  SELECT *, json_extract_string(p, '$.identificationModule.nctId') AS nct_id,
    substr(md5(json_extract_string(p, '$.identificationModule.nctId')), 1, 16) AS study_key
  FROM rec WHERE json_extract_string(p, '$.identificationModule.nctId') <> ''), el AS (
  SELECT ingest_date, run_id, page_no, pos, study_key, i AS elem_pos, c
  FROM (SELECT *, unnest(l) AS c, generate_subscripts(l, 1) AS i
        FROM (SELECT *, json_extract(p, '$.armsInterventionsModule.interventions[*]') AS l FROM v))), iv AS (
  SELECT *, json_extract_string(c, '$.type') AS intervention_type, json_extract_string(c, '$.name') AS intervention_name,
    json_extract_string(c, '$.description') AS intervention_description,
    substr(md5(concat_ws('|', json_extract_string(c, '$.type'), json_extract_string(c, '$.name'))), 1, 16) AS intervention_key
  FROM el WHERE json_extract_string(c, '$.name') <> '')
SELECT intervention_key, intervention_type, intervention_name, intervention_description, TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at
FROM iv QUALIFY row_number() OVER (PARTITION BY intervention_key ORDER BY ingest_date, run_id, page_no, pos, elem_pos) = 1)
  UNION ALL SELECT 'site', site_key, facility_name FROM (
WITH rec AS (
  SELECT ingest_date, run_id, page_no, pos, fetched_at,
    CASE WHEN studies IS NOT NULL THEN CAST(to_json(studies.protocolSection) AS VARCHAR)
         WHEN protocol_json IS NULL OR protocol_json = '' THEN NULL
         WHEN NOT json_valid(protocol_json) THEN NULL
         WHEN json_type(protocol_json) = 'OBJECT' THEN protocol_json END AS p
  FROM registry_pages),
v AS (
  SELECT *, json_extract_string(p, '$.identificationModule.nctId') AS nct_id,
    substr(md5(json_extract_string(p, '$.identificationModule.nctId')), 1, 16) AS study_key
  FROM rec WHERE json_extract_string(p, '$.identificationModule.nctId') <> ''), el AS (
  SELECT ingest_date, run_id, page_no, pos, study_key, i AS elem_pos, c
  FROM (SELECT *, unnest(l) AS c, generate_subscripts(l, 1) AS i
        FROM (SELECT *, json_extract(p, '$.contactsLocationsModule.locations[*]') AS l FROM v))), si AS (
  SELECT *, json_extract_string(c, '$.facility') AS facility_name, json_extract_string(c, '$.city') AS city,
    json_extract_string(c, '$.state') AS state, json_extract_string(c, '$.zip') AS zip,
    json_extract_string(c, '$.country') AS country,
    try_cast(json_extract_string(c, '$.geoPoint.lat') AS DOUBLE) AS latitude,
    try_cast(json_extract_string(c, '$.geoPoint.lon') AS DOUBLE) AS longitude,
    substr(md5(concat_ws('|', json_extract_string(c, '$.facility'), json_extract_string(c, '$.city'),
                          json_extract_string(c, '$.country'))), 1, 16) AS site_key
  FROM el WHERE json_extract_string(c, '$.facility') <> '' OR json_extract_string(c, '$.city') <> '')
SELECT site_key, facility_name, city, state, zip, country, latitude, longitude, TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at
FROM si QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY ingest_date, run_id, page_no, pos, elem_pos) = 1))
SELECT entity, entity_key, n_links, l.entity_key IS NOT NULL AS is_restored, l.name
FROM keys k LEFT JOIN landed l USING (entity, entity_key) WHERE (entity, entity_key) NOT IN (FROM held)
