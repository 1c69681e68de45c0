-- Reference result of the top_skills report, as DuckDB SQL over the tables as views.
WITH t AS (SELECT regexp_replace(unnest(string_split(skills, ',')), '^\s+|\s+$', '', 'g') AS skill FROM job_postings WHERE skills IS NOT NULL)
SELECT skill, count(*) AS count FROM t WHERE skill <> '' GROUP BY skill ORDER BY count DESC, skill LIMIT 15
