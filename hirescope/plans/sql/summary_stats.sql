-- Reference result of the summary_stats report, as DuckDB SQL over the tables as views.
SELECT count(*) AS total_jobs, count(DISTINCT company) AS total_companies,
  count(DISTINCT location) AS total_locations,
  coalesce(CAST(trunc(avg(CASE WHEN salary_min > 0 AND salary_max > 0 THEN (salary_min + salary_max) / 2.0 END)) AS BIGINT), 0) AS avg_salary,
  count(*) FILTER (WHERE CAST(posted_date AS DATE) = DATE '2026-01-01') AS jobs_today,
  count(*) FILTER (WHERE CAST(posted_date AS DATE) >= DATE '2025-12-25') AS jobs_this_week
FROM job_postings
