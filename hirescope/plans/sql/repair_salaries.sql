-- Reference result of the repair_salaries report, as DuckDB SQL over the tables as views.
WITH k AS (SELECT job_id, salary_min, salary_max FROM job_postings WHERE salary_min > 0 AND salary_max > 0),
m AS (SELECT median(salary_min) AS a, median(salary_max) AS b FROM k),
r AS (SELECT job_id, salary_min, salary_max, a AS typical_min, b AS typical_max,
  CASE WHEN salary_min BETWEEN a / 10 AND a * 10 THEN salary_min
       WHEN salary_min * 12 BETWEEN a / 10 AND a * 10 THEN salary_min * 12 END AS lo,
  CASE WHEN salary_max BETWEEN b / 10 AND b * 10 THEN salary_max
       WHEN salary_max * 12 BETWEEN b / 10 AND b * 10 THEN salary_max * 12 END AS hi
  FROM k, m WHERE NOT (salary_min BETWEEN a / 10 AND a * 10 AND salary_max BETWEEN b / 10 AND b * 10))
SELECT job_id, salary_min, salary_max, typical_min, typical_max,
  CASE WHEN lo > hi THEN NULL ELSE lo END AS repaired_min, CASE WHEN lo > hi THEN NULL ELSE hi END AS repaired_max FROM r
