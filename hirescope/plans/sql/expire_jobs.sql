-- Reference result of the expire_jobs report, as DuckDB SQL over the tables as views.
SELECT * FROM job_postings WHERE posted_date IS NULL OR posted_date >= TIMESTAMPTZ '2025-10-03 00:00:00+00'
