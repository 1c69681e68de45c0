-- Reference result of the load_with_fallback report, as DuckDB SQL over the tables as views.
SELECT job_id, title, company, location, skills, experience, salary, CAST(salary_min AS DOUBLE) AS salary_min,
  CAST(salary_max AS DOUBLE) AS salary_max, description, url, category, posted_date
FROM job_postings WHERE posted_date >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
