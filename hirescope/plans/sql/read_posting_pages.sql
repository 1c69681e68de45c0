-- Reference result of the read_posting_pages report, as DuckDB SQL over the tables as views.
WITH x AS (SELECT page_id, fetch_id, fetched_at, unnest(results) AS item,
  CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position FROM fetched_pages)
SELECT page_id, position, fetch_id, fetched_at, item.id AS id, item.title AS title, item.description AS description,
  item.created AS created, item.redirect_url AS redirect_url, item.salary_min AS salary_min,
  item.salary_max AS salary_max, item.company.display_name AS company_name,
  item.location.display_name AS location_name, item.category.label AS category_label
FROM x
