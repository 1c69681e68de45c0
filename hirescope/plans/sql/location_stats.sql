-- Reference result of the location_stats report, as DuckDB SQL over the tables as views.
SELECT location, count(*) AS job_count, round_even(avg(salary_min), 0) AS avg_salary_min,
  round_even(avg(salary_max), 0) AS avg_salary_max,
  (round_even(avg(salary_min), 0) + round_even(avg(salary_max), 0)) / 2 AS avg_salary
FROM job_postings WHERE location IS NOT NULL GROUP BY location ORDER BY job_count DESC, location LIMIT 15
