-- One staging row per sponsor name, class from its first mention.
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
QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY ingest_date, run_id, page_no, pos, elem_pos) = 1
