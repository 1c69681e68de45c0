-- Reference result of the recent_top_companies report, as DuckDB SQL over the tables as views.
WITH n AS (SELECT * FROM job_postings ORDER BY posted_date DESC, job_id LIMIT 100)
SELECT CASE WHEN company IS NULL OR company = '' THEN 'Unknown' ELSE company END AS company, count(*) AS job_count
FROM n GROUP BY 1 ORDER BY job_count DESC, company LIMIT 5
