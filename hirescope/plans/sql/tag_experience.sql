-- Reference result of the tag_experience report, as DuckDB SQL over the tables as views.
WITH x AS (SELECT page_id, unnest(results) AS item,
  CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position FROM fetched_pages),
y AS (SELECT page_id, position, lower(coalesce(item.title, '')) AS t, lower(coalesce(item.description, '')) AS d FROM x)
SELECT page_id, position, CASE
  WHEN contains(t, 'senior') OR contains(t, 'lead') OR contains(t, 'principal') THEN '5-10 years'
  WHEN contains(t, 'junior') OR contains(t, 'entry') OR contains(t, 'fresher') THEN '0-2 years'
  WHEN contains(t, 'mid') OR contains(t, 'intermediate') THEN '2-5 years'
  WHEN contains(d, '5+') OR contains(d, 'minimum 5') THEN '5-10 years'
  WHEN contains(d, '3+') OR contains(d, 'minimum 3') THEN '2-5 years'
  ELSE '0-2 years' END AS experience
FROM y
