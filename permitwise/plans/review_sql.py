"""Reference SQL (DuckDB dialect) for the upload, page-budget and quota jobs.

Standalone queries over the tables registered as views under their own names,
used by the tests to state what the Spark jobs return.
"""

from __future__ import annotations

_KINDS = """
k AS (
  SELECT *,
    CASE WHEN position('.' IN split_part(path, '/', -1)) > 0
         THEN lower(regexp_extract(split_part(path, '/', -1), '\\.([^.]*)$', 1)) ELSE '' END AS suffix
  FROM plan_files
),
kinds AS (
  SELECT *,
    CASE WHEN suffix = 'pdf' THEN 'pdf' WHEN suffix IN ('png', 'jpg', 'jpeg', 'webp') THEN 'image' ELSE 'unsupported' END AS kind,
    CASE suffix WHEN 'pdf' THEN 'application/pdf' WHEN 'png' THEN 'image/png' WHEN 'webp' THEN 'image/webp'
                WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' END AS mime
  FROM k
),
classified AS (
  SELECT *,
    CASE WHEN NOT present THEN 'missing'
         WHEN kind = 'unsupported' THEN 'unsupported'
         WHEN NOT readable OR (kind = 'pdf' AND pages IS NULL) THEN 'unreadable' END AS warning
  FROM kinds
)"""

SCANNED_DOCUMENTS = f"""WITH {_KINDS}
SELECT permit_id, position, kind, mime, warning FROM classified"""

SUBMISSION_LIMITS = """WITH per AS (SELECT permit_id, count(*) AS n, max(length) AS max_length FROM plan_files GROUP BY permit_id)
SELECT a.permit_id, CAST(coalesce(p.n, 0) AS INTEGER) AS n_files, p.max_length,
  CASE WHEN coalesce(p.n, 0) > 10 THEN 'too_many_files' WHEN p.max_length > 52428800 THEN 'file_too_large' END AS reason,
  (CASE WHEN coalesce(p.n, 0) > 10 THEN 'too_many_files' WHEN p.max_length > 52428800 THEN 'file_too_large' END) IS NULL AS accepted,
  (CASE WHEN coalesce(p.n, 0) > 10 THEN 'too_many_files' WHEN p.max_length > 52428800 THEN 'file_too_large' END) IS NULL
    AND coalesce(p.n, 0) >= 1 AS extraction_ok
FROM applications a LEFT JOIN per p USING (permit_id)"""

# The greedy grant needs the pages used before each file; a recursive walk over
# the files of each permit states it without the closed form the job uses.
PAGE_BUDGET = f"""WITH RECURSIVE {_KINDS},
costed AS (
  SELECT permit_id, position,
    CASE WHEN warning IS NULL AND kind = 'pdf' THEN greatest(pages, 0) WHEN warning IS NULL AND kind = 'image' THEN 1 ELSE 0 END AS cost,
    row_number() OVER (PARTITION BY permit_id ORDER BY position) AS i
  FROM classified
),
walk AS (
  SELECT permit_id, position, i, cost, 0 AS used_before,
    least(cost, 10) AS granted, false AS skipped
  FROM costed WHERE i = 1
  UNION ALL
  SELECT c.permit_id, c.position, c.i, c.cost, w.used_before + w.granted,
    CASE WHEN w.used_before + w.granted >= 10 THEN 0 ELSE least(c.cost, 10 - (w.used_before + w.granted)) END,
    w.used_before + w.granted >= 10
  FROM walk w JOIN costed c ON c.permit_id = w.permit_id AND c.i = w.i + 1
)
SELECT permit_id, position, CAST(granted AS INTEGER) AS granted_pages, skipped,
  bool_or(skipped) OVER (PARTITION BY permit_id) AS truncated
FROM walk"""

DAILY_QUOTA = """WITH d AS (
  SELECT DISTINCT ON (event_id) * FROM api_requests
  ORDER BY event_id, received_ts NULLS FIRST, ts NULLS FIRST, key_id NULLS FIRST, host NULLS FIRST, endpoint NULLS FIRST, has_files NULLS FIRST
),
e AS (
  SELECT event_id, ts, endpoint, CAST(date_trunc('day', ts AT TIME ZONE 'UTC') AS DATE) AS day
  FROM d WHERE has_files AND endpoint IN ('/check', '/extract')
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY ts, event_id) AS INTEGER) AS day_rank FROM e
)
SELECT event_id, day, day_rank, day_rank <= 200 AS within_quota,
  CASE WHEN day_rank <= 200 THEN 'review' WHEN endpoint = '/check' THEN 'degraded' ELSE 'rejected' END AS outcome
FROM r"""
