-- Landed rows that cannot be loaded, with the reason.
WITH r AS (
  SELECT ingest_date, run_id, page_no, pos, studies, protocol_json,
    CASE WHEN studies IS NOT NULL THEN CAST(to_json(studies.protocolSection) AS VARCHAR)
         WHEN protocol_json IS NULL OR protocol_json = '' THEN NULL
         WHEN NOT json_valid(protocol_json) THEN NULL
         WHEN json_type(protocol_json) = 'OBJECT' THEN protocol_json END AS p
  FROM registry_pages),
c AS (
  SELECT ingest_date, run_id, page_no, pos,
    CASE WHEN json_extract_string(p, '$.identificationModule.nctId') <> '' THEN NULL
         WHEN studies IS NOT NULL THEN 'missing_id'
         WHEN protocol_json IS NULL OR protocol_json = '' THEN 'unparsable'
         WHEN NOT json_valid(protocol_json) THEN 'unparsable'
         WHEN json_type(protocol_json) <> 'OBJECT' THEN 'not_object'
         ELSE 'missing_id' END AS reason
  FROM r)
SELECT * FROM c WHERE reason IS NOT NULL
