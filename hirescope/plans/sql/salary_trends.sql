-- Reference result of the salary_trends report, as DuckDB SQL over the tables as views.
WITH s AS (SELECT location AS group_value, (salary_min + salary_max) / 2.0 AS mid
  FROM job_postings WHERE salary_min > 0 AND salary_max > 0 AND location IS NOT NULL)
SELECT group_value, round_even(avg(mid), 0) AS avg_salary, round_even(median(mid), 0) AS median_salary,
  round_even(min(mid), 0) AS min_salary, round_even(max(mid), 0) AS max_salary, count(*) AS job_count
FROM s GROUP BY group_value ORDER BY avg_salary DESC, group_value LIMIT 10
