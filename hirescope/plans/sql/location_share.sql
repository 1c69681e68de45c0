-- Reference result of the location_share report, as DuckDB SQL over the tables as views.
WITH c AS (SELECT CASE WHEN location IS NULL OR location = '' THEN 'Unknown' ELSE location END AS location,
  count(*) AS job_count FROM job_postings GROUP BY 1)
SELECT location, job_count, round(job_count * 100.0 / (SELECT count(*) FROM job_postings), 1) AS percent
FROM c ORDER BY job_count DESC, location LIMIT 8
