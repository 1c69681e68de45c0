-- Reference result of the distinct_skills report, as DuckDB SQL over the tables as views.
SELECT DISTINCT regexp_replace(unnest(string_split(skills, ',')), '^\s+|\s+$', '', 'g') AS skill
FROM job_postings WHERE skills IS NOT NULL ORDER BY skill
