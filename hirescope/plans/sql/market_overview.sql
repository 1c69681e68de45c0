-- Reference result of the market_overview report, as DuckDB SQL over the tables as views.
WITH r AS (SELECT * FROM job_postings WHERE posted_date >= TIMESTAMPTZ '2025-12-02 00:00:00+00'),
c AS (SELECT company AS key, count(*) AS value FROM r WHERE company IS NOT NULL GROUP BY company),
l AS (SELECT location AS key, count(*) AS value FROM r WHERE location IS NOT NULL GROUP BY location)
SELECT 'company' AS section, CAST(row_number() OVER (ORDER BY value DESC, key) AS INTEGER) AS rank, key, value
FROM c QUALIFY rank <= 10
UNION ALL
SELECT 'location', CAST(row_number() OVER (ORDER BY value DESC, key) AS INTEGER), key, value FROM l
QUALIFY row_number() OVER (ORDER BY value DESC, key) <= 10
UNION ALL
SELECT 'salary', NULL, 'avg_salary_min', CAST(trunc(avg(salary_min)) AS BIGINT) FROM r
UNION ALL
SELECT 'salary', NULL, 'avg_salary_max', CAST(trunc(avg(salary_max)) AS BIGINT) FROM r
UNION ALL
SELECT 'salary', NULL, 'avg_salary', CAST(trunc(avg((salary_min + salary_max) / 2.0)) AS BIGINT) FROM r
