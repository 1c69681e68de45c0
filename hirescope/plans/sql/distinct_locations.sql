-- Reference result of the distinct_locations report, as DuckDB SQL over the tables as views.
SELECT DISTINCT location FROM job_postings WHERE location IS NOT NULL ORDER BY location
