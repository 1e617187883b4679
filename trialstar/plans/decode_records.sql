-- Per ingest date: rows by storage form and text rows that are not a JSON object.
WITH t AS (
  SELECT ingest_date, studies IS NOT NULL AS is_struct,
    CASE WHEN protocol_json IS NULL OR protocol_json = '' THEN false
         WHEN NOT json_valid(protocol_json) THEN false
         ELSE json_type(protocol_json) = 'OBJECT' END AS is_object
  FROM registry_pages)
SELECT ingest_date, count(*)::BIGINT AS n_rows, count_if(is_struct)::BIGINT AS n_struct,
  count_if(NOT is_struct)::BIGINT AS n_text, count_if(NOT is_struct AND NOT is_object)::BIGINT AS n_unparsable
FROM t GROUP BY ingest_date
