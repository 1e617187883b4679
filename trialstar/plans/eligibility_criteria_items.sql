-- Single criteria of the winning eligibility texts, each under the nearest heading above it.
WITH s AS (
  SELECT study_key, eligibility_criteria AS t FROM stg_studies WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS')
  QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
l AS (SELECT study_key, unnest(string_split(t, chr(10))) AS line, generate_subscripts(string_split(t, chr(10)), 1) AS line_no FROM s WHERE t IS NOT NULL),
c AS (SELECT study_key, line_no, regexp_replace(regexp_replace(line, '^[\s*]+', ''), '\s+$', '') AS criterion FROM l),
h AS (SELECT *, CASE WHEN regexp_full_match(lower(criterion), '(inclusion|exclusion) criteria:?') THEN lower(criterion)[1:9] END AS heading FROM c WHERE criterion <> ''),
k AS (SELECT *, last_value(heading IGNORE NULLS) OVER (PARTITION BY study_key ORDER BY line_no) AS kind FROM h)
SELECT study_key, row_number() OVER (PARTITION BY study_key ORDER BY line_no)::INT AS item_no, kind, criterion FROM k WHERE heading IS NULL
