-- Reference result of the salary_midpoints report, as DuckDB SQL over the tables as views.
SELECT job_id, title, company, location, salary_min, salary_max, posted_date,
  (salary_min + salary_max) / 2.0 AS midpoint FROM job_postings WHERE salary_min > 0 AND salary_max > 0
