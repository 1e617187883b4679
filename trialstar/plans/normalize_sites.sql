-- One staging row per facility, city and country; first address and coordinates win.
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
FROM si QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY ingest_date, run_id, page_no, pos, elem_pos) = 1
