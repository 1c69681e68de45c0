-- Reference result of the scan_jobs report, as DuckDB SQL over the tables as views.
SELECT job_id, title, company, location, skills, experience, salary, salary_min, salary_max, description,
  url, category, posted_date FROM job_postings
