-- Reference result of the read_latest_snapshot report, as DuckDB SQL over the tables as views.
WITH s AS (SELECT snapshot_name FROM job_snapshots ORDER BY file_modified DESC, snapshot_name DESC LIMIT 1)
SELECT row_no, job_id, title, company, skills, location, experience, salary,
  try_cast(salary_min AS DOUBLE) AS salary_min, try_cast(salary_max AS DOUBLE) AS salary_max, description,
  try_cast(posted_date AS TIMESTAMPTZ) AS posted_date, url, category
FROM job_snapshots WHERE snapshot_name = (SELECT snapshot_name FROM s)
