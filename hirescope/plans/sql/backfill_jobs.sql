-- Reference result of the backfill_jobs report, as DuckDB SQL over the tables as views.
WITH s AS (SELECT snapshot_name FROM job_snapshots ORDER BY file_modified DESC, snapshot_name DESC LIMIT 1),
r AS (SELECT *, regexp_replace(job_id, '^\s+|\s+$', '', 'g') AS tid FROM job_snapshots
  WHERE snapshot_name = (SELECT snapshot_name FROM s)),
f AS (SELECT * FROM r WHERE tid IS NOT NULL AND tid <> '' QUALIFY row_number() OVER (PARTITION BY tid ORDER BY row_no) = 1),
a AS (SELECT tid AS job_id, title, company, location, skills, experience, salary,
  coalesce(CAST(trunc(try_cast(salary_min AS DOUBLE)) AS BIGINT), 0) AS salary_min,
  coalesce(CAST(trunc(try_cast(salary_max AS DOUBLE)) AS BIGINT), 0) AS salary_max,
  description, url, category,
  coalesce(try_cast(posted_date AS TIMESTAMPTZ), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS posted_date,
  TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at
  FROM f WHERE tid NOT IN (SELECT job_id FROM job_postings))
SELECT * FROM job_postings UNION ALL SELECT * FROM a
