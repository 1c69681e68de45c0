-- Reference result of the salary_spread report, as DuckDB SQL over the tables as views.
WITH s AS (SELECT location AS g, (salary_min + salary_max) / 2.0 AS mid
  FROM job_postings WHERE salary_min > 0 AND salary_max > 0 AND location IS NOT NULL),
t AS (SELECT g, round_even(avg(mid), 0) AS avg_salary FROM s GROUP BY g ORDER BY avg_salary DESC, g LIMIT 10)
SELECT min(avg_salary) AS min_avg, max(avg_salary) AS max_avg, avg(avg_salary) AS mean_avg
FROM t WHERE avg_salary > 0
