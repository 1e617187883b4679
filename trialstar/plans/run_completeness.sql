-- Per run: distinct pages, gaps from page 1 on, and the first page number that the run lacks.
WITH p AS (SELECT run_id, page_no, bool_or(next_page_token IS NULL) AS ended FROM registry_pages WHERE page_no >= 1 GROUP BY ALL),
r AS (SELECT run_id, count(*) AS n_pages, max(page_no) AS last_page, bool_or(ended) AS ended, list(page_no) AS pages FROM p GROUP BY run_id),
c AS (SELECT *, last_page = n_pages AND ended AS is_complete FROM r)
SELECT run_id, n_pages, last_page::INT AS last_page, (last_page - n_pages)::BIGINT AS n_missing, is_complete,
  CASE WHEN NOT is_complete THEN list_min(list_filter(range(1, last_page + 2), lambda x: NOT list_contains(pages, x)))::BIGINT END AS resume_page
FROM c
