-- Reference result of the experience_distribution report, as DuckDB SQL over the tables as views.
SELECT experience AS experience_level, count(*) AS count FROM job_postings
WHERE experience IS NOT NULL GROUP BY experience ORDER BY count DESC, experience_level
