-- One wide staging row per nct_id: the first valid landed row in load order.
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
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY ingest_date, run_id, page_no, pos) = 1
