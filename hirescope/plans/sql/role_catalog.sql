-- Reference result of the role_catalog report, as DuckDB SQL over the tables as views.
WITH t AS (SELECT DISTINCT title FROM job_postings WHERE title IS NOT NULL),
c AS (SELECT regexp_replace(split_part(split_part(split_part(title, '-', 1), '|', 1), '(', 1), '^\s+|\s+$', '', 'g') AS role
  FROM t WHERE length(title) <= 80 AND length(title) - length(replace(title, '(', '')) <= 2)
SELECT DISTINCT role FROM c WHERE length(role) > 5 AND NOT regexp_full_match(role, '[0-9]+')
ORDER BY role LIMIT 100
