-- Studies after loading every ingest date in order: the last date decides, links of all dates count.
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
  FROM rec WHERE json_extract_string(p, '$.identificationModule.nctId') <> ''),
d AS (SELECT *, json_extract_string(p, '$.statusModule.overallStatus') AS overall_status,
    try_cast(regexp_extract(json_extract_string(p, '$.designModule.enrollmentInfo.count'), '^(-?[0-9]+)(\.0*)?$', 1) AS BIGINT) AS enrollment_count
  FROM v QUALIFY row_number() OVER (PARTITION BY nct_id, ingest_date ORDER BY run_id, page_no, pos) = 1),
n AS (SELECT nct_id, count(*)::BIGINT AS n_loads, max(ingest_date) AS last_loaded FROM d GROUP BY nct_id),
sponsors AS (SELECT study_key, count(*)::BIGINT AS num_sponsors FROM (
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
sk AS (SELECT *, substr(md5(sponsor_name), 1, 16) AS sponsor_key FROM sp),
d AS (SELECT DISTINCT study_key, sponsor_key, role FROM sk)
SELECT substr(md5(study_key || '|' || sponsor_key || '|' || role), 1, 16) AS study_sponsor_key,
  study_key, sponsor_key, role = 'lead' AS is_lead, role <> 'lead' AS is_collaborator, TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at
FROM d) GROUP BY study_key),
conditions AS (SELECT study_key, count(*)::BIGINT AS num_conditions FROM (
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
cn AS (SELECT study_key, substr(md5(json_extract_string(c, '$')), 1, 16) AS condition_key FROM el
       WHERE json_extract_string(c, '$') <> ''),
d AS (SELECT DISTINCT study_key, condition_key FROM cn)
SELECT substr(md5(study_key || '|' || condition_key), 1, 16) AS study_condition_key, study_key, condition_key,
  TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at FROM d) GROUP BY study_key),
interventions AS (SELECT study_key, count(*)::BIGINT AS num_interventions FROM (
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
  FROM el WHERE json_extract_string(c, '$.name') <> ''),
d AS (SELECT DISTINCT study_key, intervention_key FROM iv)
SELECT substr(md5(study_key || '|' || intervention_key), 1, 16) AS study_intervention_key, study_key, intervention_key,
  TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at FROM d) GROUP BY study_key),
sites AS (SELECT study_key, count(*)::BIGINT AS num_sites FROM (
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
  FROM el WHERE json_extract_string(c, '$.facility') <> '' OR json_extract_string(c, '$.city') <> ''),
d AS (SELECT DISTINCT study_key, site_key FROM si)
SELECT substr(md5(study_key || '|' || site_key), 1, 16) AS study_site_key, study_key, site_key,
  TIMESTAMPTZ '2025-11-01 06:00:00+00' AS etl_created_at FROM d) GROUP BY study_key)
SELECT d.study_key, nct_id, overall_status, enrollment_count,
  coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION'), false) AS is_active,
  coalesce(num_sponsors, 0) AS num_sponsors, coalesce(num_conditions, 0) AS num_conditions, coalesce(num_interventions, 0) AS num_interventions, coalesce(num_sites, 0) AS num_sites, n_loads, last_loaded
FROM d JOIN n USING (nct_id) LEFT JOIN sponsors ON sponsors.study_key = d.study_key LEFT JOIN conditions ON conditions.study_key = d.study_key LEFT JOIN interventions ON interventions.study_key = d.study_key LEFT JOIN sites ON sites.study_key = d.study_key
WHERE d.ingest_date = n.last_loaded
