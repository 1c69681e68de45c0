-- Reference result of the top_companies report, as DuckDB SQL over the tables as views.
SELECT company, count(*) AS job_count FROM job_postings WHERE company IS NOT NULL
GROUP BY company ORDER BY job_count DESC, company LIMIT 15
