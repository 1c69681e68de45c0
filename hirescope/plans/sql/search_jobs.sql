-- Reference result of the search_jobs report, as DuckDB SQL over the tables as views.
SELECT * FROM job_postings
