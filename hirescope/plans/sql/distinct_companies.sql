-- Reference result of the distinct_companies report, as DuckDB SQL over the tables as views.
SELECT DISTINCT company FROM job_postings WHERE company IS NOT NULL ORDER BY company
