-- How many of a day's records fill each field, how many values it has, and whether it was filled before.
WITH rec AS (
  SELECT ingest_date, run_id, page_no, pos, fetched_at,
    CASE WHEN studies IS NOT NULL THEN CAST(to_json(studies.protocolSection) AS VARCHAR)
         WHEN protocol_json IS NULL OR protocol_json = '' THEN NULL
         WHEN NOT json_valid(protocol_json) THEN NULL
         WHEN json_type(protocol_json) = 'OBJECT' THEN protocol_json END AS p
  FROM (SELECT DISTINCT * FROM registry_pages)),
v AS (
  SELECT *, json_extract_string(p, '$.identificationModule.nctId') AS nct_id,
    substr(md5(json_extract_string(p, '$.identificationModule.nctId')), 1, 16) AS study_key
  FROM rec WHERE json_extract_string(p, '$.identificationModule.nctId') <> ''),
f AS (SELECT unnest(string_split_regex('identificationModule.nctId identificationModule.briefTitle identificationModule.officialTitle identificationModule.acronym
identificationModule.orgStudyIdInfo.id descriptionModule.briefSummary descriptionModule.detailedDescription statusModule.overallStatus
statusModule.statusVerifiedDate statusModule.whyStopped statusModule.startDateStruct.date statusModule.startDateStruct.type
statusModule.completionDateStruct.date statusModule.completionDateStruct.type statusModule.primaryCompletionDateStruct.date
statusModule.primaryCompletionDateStruct.type statusModule.lastUpdatePostDateStruct.date statusModule.lastUpdatePostDateStruct.type
statusModule.expandedAccessInfo.hasExpandedAccess designModule.studyType designModule.patientRegistry designModule.targetDuration
designModule.enrollmentInfo.count designModule.enrollmentInfo.type designModule.designInfo.allocation designModule.designInfo.interventionModel
designModule.designInfo.primaryPurpose designModule.designInfo.maskingInfo.masking designModule.designInfo.maskingInfo.maskingDescription
eligibilityModule.eligibilityCriteria eligibilityModule.healthyVolunteers eligibilityModule.sex eligibilityModule.minimumAge
eligibilityModule.maximumAge oversightModule.oversightHasDmc oversightModule.isFdaRegulatedDrug oversightModule.isFdaRegulatedDevice
sponsorCollaboratorsModule.leadSponsor.name sponsorCollaboratorsModule.leadSponsor.class sponsorCollaboratorsModule.collaborators.name
sponsorCollaboratorsModule.collaborators.class conditionsModule.conditions armsInterventionsModule.interventions.type
armsInterventionsModule.interventions.name armsInterventionsModule.interventions.description contactsLocationsModule.locations.facility
contactsLocationsModule.locations.city contactsLocationsModule.locations.state contactsLocationsModule.locations.zip
contactsLocationsModule.locations.country contactsLocationsModule.locations.geoPoint.lat contactsLocationsModule.locations.geoPoint.lon', '\s+')) AS field),
r AS (SELECT row_number() OVER () AS id, ingest_date, p FROM v),
j AS (SELECT r.ingest_date, r.id, regexp_replace(substr(t.fullkey, 3), '\[[0-9]+\]', '', 'g') AS field, t.atom ->> '$' AS value
  FROM r, json_tree(r.p) t WHERE t.atom IS NOT NULL),
u AS (SELECT ingest_date, id, field, CASE WHEN field LIKE '%geoPoint%' THEN CAST(CAST(value AS DOUBLE) AS VARCHAR)
    WHEN field LIKE '%enrollmentInfo.count' THEN regexp_extract(value, '^(-?[0-9]+)(\.0*)?$', 1) ELSE value END AS value FROM j WHERE value <> ''),
n AS (SELECT ingest_date, count(*) AS n_records FROM r GROUP BY ALL),
g AS (SELECT ingest_date, field, count(DISTINCT id) AS n_filled, count(DISTINCT value) AS n_distinct FROM u WHERE value <> '' GROUP BY ALL)
SELECT ingest_date, field, n_records, coalesce(n_filled, 0) AS n_filled, coalesce(n_distinct, 0) AS n_distinct,
  coalesce(n_filled, 0) = 0 AND coalesce(max(n_filled) OVER (PARTITION BY field ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS is_lost
FROM n CROSS JOIN f LEFT JOIN g USING (ingest_date, field)
