-- Reference result of the ingest_audit report, as DuckDB SQL over the tables as views.
WITH ids AS (SELECT regexp_replace(coalesce(item.id, ''), '^\s+|\s+$', '', 'g') AS job_id
  FROM (SELECT unnest(results) AS item FROM fetched_pages)),
sent AS (SELECT DISTINCT job_id FROM ids WHERE job_id <> ''),
kept AS (SELECT job_id FROM job_postings WHERE (SELECT count(*) FROM sent) = 0 OR posted_date IS NULL
  OR posted_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY),
n AS (SELECT (SELECT count(*) FROM job_postings) AS stored_before, (SELECT count(*) FROM ids) AS fetched,
  (SELECT count(*) FROM ids WHERE job_id = '') AS rejected, (SELECT count(*) FROM sent) AS saved,
  (SELECT count(*) FROM kept) AS kept)
SELECT stored_before, fetched, rejected, fetched - rejected - saved AS duplicates, saved,
  stored_before - kept AS expired,
  (SELECT count(*) FROM (SELECT job_id FROM kept UNION SELECT job_id FROM sent)) AS stored_after,
  CASE WHEN saved > 0 THEN TIMESTAMPTZ '2026-01-01 00:00:00+00'
    ELSE (SELECT max(file_modified) FROM job_snapshots) END AS last_snapshot_at FROM n
