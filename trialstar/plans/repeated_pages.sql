-- Pages whose distinct content repeats an earlier page of the same run and day.
WITH d AS (SELECT DISTINCT * FROM registry_pages),
pg AS (SELECT ingest_date, run_id, page_no,
         list(struct_pack(pos := pos, j := protocol_json, s := studies) ORDER BY pos, protocol_json) AS content,
         count(*)::BIGINT AS n_rows
       FROM d GROUP BY ALL)
SELECT a.ingest_date, a.run_id, a.page_no, min(b.page_no) AS first_page_no, a.n_rows
FROM pg a JOIN pg b ON a.ingest_date = b.ingest_date AND a.run_id = b.run_id AND b.page_no < a.page_no
  AND a.content = b.content
GROUP BY a.ingest_date, a.run_id, a.page_no, a.n_rows
