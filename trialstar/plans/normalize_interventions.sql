-- One staging row per intervention type and name, first description wins.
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
FROM iv QUALIFY row_number() OVER (PARTITION BY intervention_key ORDER BY ingest_date, run_id, page_no, pos, elem_pos) = 1
