-- Reference result of the skill_salary report, as DuckDB SQL over the tables as views.
WITH t AS (SELECT DISTINCT job_id, regexp_replace(unnest(string_split(skills, ',')), '^\s+|\s+$', '', 'g') AS skill, (salary_min + salary_max) / 2.0 AS mid
  FROM job_postings WHERE skills IS NOT NULL AND salary_min > 0 AND salary_max > 0)
SELECT skill, count(*) AS job_count, round_even(avg(mid), 0) AS avg_salary, round_even(median(mid), 0) AS median_salary
FROM t WHERE skill <> '' GROUP BY skill ORDER BY avg_salary DESC, skill
