-- Reference result of the trending_skills report, as DuckDB SQL over the tables as views.
WITH j AS (SELECT job_id, skills, posted_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY AS recent
  FROM job_postings WHERE posted_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 60 DAY),
t AS (SELECT DISTINCT job_id, recent, regexp_replace(unnest(string_split(skills, ',')), '^\s+|\s+$', '', 'g') AS skill
  FROM j WHERE skills IS NOT NULL),
c AS (SELECT skill, count(*) FILTER (recent) AS recent_jobs, count(*) FILTER (NOT recent) AS previous_jobs
  FROM t WHERE skill <> '' GROUP BY skill),
n AS (SELECT count(*) FILTER (recent) AS r, count(*) FILTER (NOT recent) AS p FROM j),
s AS (SELECT skill, recent_jobs, previous_jobs, 100.0 * recent_jobs / nullif(r, 0) AS recent_share,
  100.0 * previous_jobs / nullif(p, 0) AS previous_share FROM c, n)
SELECT *, recent_share / nullif(previous_share, 0) AS growth FROM s
