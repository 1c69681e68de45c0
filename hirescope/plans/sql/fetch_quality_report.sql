-- Reference result of the fetch_quality_report report, as DuckDB SQL over the tables as views.
WITH x AS (SELECT fetch_id, unnest(results) AS item FROM fetched_pages),
i AS (SELECT fetch_id, item.id AS id, regexp_replace(item.id, '^\s+|\s+$', '', 'g') AS tid,
  item.created AS created, item.company AS company, item.location AS location,
  item.salary_min AS smin, item.salary_max AS smax FROM x),
ic AS (SELECT fetch_id, count(*) AS items,
  count(*) FILTER (WHERE id IS NULL OR tid = '') AS blank_ids,
  count(*) FILTER (WHERE NOT (id IS NULL OR tid = '') AND tid <> id) AS padded_ids,
  count(*) FILTER (WHERE try_cast(created AS TIMESTAMPTZ) IS NULL) AS bad_dates,
  count(*) FILTER (WHERE company.display_name IS NULL) AS no_company,
  count(*) FILTER (WHERE location.display_name IS NULL) AS no_location,
  count(*) FILTER (WHERE coalesce(smin, 0) = 0 OR coalesce(smax, 0) = 0) AS no_salary,
  count(*) FILTER (WHERE NOT (id IS NULL OR tid = '')) - count(DISTINCT CASE WHEN NOT (id IS NULL OR tid = '') THEN tid END) AS repeats
  FROM i GROUP BY fetch_id),
pc AS (SELECT fetch_id, count(*) AS pages, count(*) FILTER (WHERE results IS NULL OR len(results) = 0) AS empty_pages
  FROM fetched_pages GROUP BY fetch_id)
SELECT pc.fetch_id, pages, empty_pages, coalesce(items, 0) AS items, coalesce(blank_ids, 0) AS blank_ids,
  coalesce(padded_ids, 0) AS padded_ids, coalesce(bad_dates, 0) AS bad_dates, coalesce(no_company, 0) AS no_company,
  coalesce(no_location, 0) AS no_location, coalesce(no_salary, 0) AS no_salary, coalesce(repeats, 0) AS repeats
FROM pc LEFT JOIN ic ON pc.fetch_id = ic.fetch_id
