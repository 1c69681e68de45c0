-- Reference result of the search_yield report, as DuckDB SQL over the tables as views.
WITH p AS (SELECT search_role, search_city, count(*) AS pages FROM fetched_pages GROUP BY ALL),
i AS (SELECT search_role, search_city, regexp_replace(item.id, '^\s+|\s+$', '', 'g') AS job_id
  FROM (SELECT search_role, search_city, unnest(results) AS item FROM fetched_pages)),
s AS (SELECT search_role, search_city, job_id, count(*) AS n FROM i WHERE job_id <> '' GROUP BY ALL)
SELECT search_role, search_city, any_value(pages) AS pages, CAST(coalesce(sum(n), 0) AS BIGINT) AS items,
  count(job_id) AS jobs,
  count(job_id) FILTER (NOT EXISTS (SELECT 1 FROM s o WHERE o.job_id = s.job_id
    AND (o.search_role, o.search_city) <> (s.search_role, s.search_city))) AS only_here,
  count(job_id) FILTER (job_id NOT IN (SELECT job_id FROM job_postings)) AS new_jobs
FROM p LEFT JOIN s USING (search_role, search_city) GROUP BY search_role, search_city
