-- Reference result of the skill_cooccurrence report, as DuckDB SQL over the tables as views.
WITH p AS (SELECT row_number() OVER () AS row, skills FROM job_postings),
t AS (SELECT DISTINCT row, regexp_replace(unnest(string_split(skills, ',')), '^\s+|\s+$', '', 'g') AS skill FROM p)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS job_count
FROM t a JOIN t b ON a.row = b.row AND a.skill < b.skill WHERE a.skill <> ''
GROUP BY ALL ORDER BY job_count DESC, skill_a, skill_b
