-- Landed rows that are usable study records.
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
SELECT ingest_date, run_id, page_no, pos, nct_id, study_key FROM v
