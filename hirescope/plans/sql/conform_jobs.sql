-- Reference result of the conform_jobs report, as DuckDB SQL over the tables as views.
WITH x AS (SELECT page_id, unnest(results) AS item,
  CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position FROM fetched_pages),
y AS (SELECT page_id, position, item, coalesce(item.title, '') AS title, coalesce(item.description, '') AS descr,
  coalesce(item.category.label, '') AS category, coalesce(item.salary_min, 0.0) AS smin,
  coalesce(item.salary_max, 0.0) AS smax FROM x),
z AS (SELECT *, lower(title) AS t, lower(descr) AS d, lower(category) AS c FROM y),
f AS (SELECT *, list_slice(list_filter(['Python', 'Java', 'JavaScript', 'React', 'Node.js',
  'Angular', 'Vue.js', 'Django', 'Flask', 'Spring Boot', 'AWS', 'Azure', 'Docker', 'Kubernetes', 'SQL', 'MongoDB',
  'PostgreSQL', 'Machine Learning', 'AI', 'Data Science', 'DevOps', 'CI/CD', 'Git', 'REST API', 'Microservices',
  'Agile', 'Scrum', 'HTML', 'CSS', 'TypeScript', 'C++', 'C#', '.NET', 'PHP', 'Ruby', 'Go', 'Rust', 'Swift',
  'Kotlin', 'TensorFlow', 'PyTorch', 'Spark', 'Hadoop', 'Tableau', 'Power BI'],
  lambda s: contains(d, lower(s)) OR contains(t, lower(s)) OR contains(c, lower(s))), 1, 10) AS found FROM z),
flat AS (SELECT page_id, position, coalesce(item.id, '') AS job_id, title,
  coalesce(item.company.display_name, 'Unknown') AS company, coalesce(item.location.display_name, '') AS location,
  CASE WHEN len(found) > 0 THEN array_to_string(found, ', ')
       WHEN contains(t, 'software') OR contains(t, 'developer') THEN 'Python, JavaScript, SQL'
       WHEN contains(t, 'data') THEN 'Python, SQL, Data Science' ELSE '' END AS skills,
  CASE WHEN contains(t, 'senior') OR contains(t, 'lead') OR contains(t, 'principal') THEN '5-10 years'
       WHEN contains(t, 'junior') OR contains(t, 'entry') OR contains(t, 'fresher') THEN '0-2 years'
       WHEN contains(t, 'mid') OR contains(t, 'intermediate') THEN '2-5 years'
       WHEN contains(d, '5+') OR contains(d, 'minimum 5') THEN '5-10 years'
       WHEN contains(d, '3+') OR contains(d, 'minimum 3') THEN '2-5 years' ELSE '0-2 years' END AS experience,
  CASE WHEN smin <> 0 AND smax <> 0 THEN regexp_replace(CAST(smin AS VARCHAR), '\.0$', '') || '-'
       || regexp_replace(CAST(smax AS VARCHAR), '\.0$', '') ELSE 'Not specified' END AS salary,
  smin AS salary_min, smax AS salary_max, substring(descr, 1, 500) AS description,
  coalesce(item.redirect_url, '') AS url, category, try_cast(item.created AS TIMESTAMPTZ) AS posted_date
  FROM f),
conformed AS (SELECT page_id, position, regexp_replace(job_id, '^\s+|\s+$', '', 'g') AS job_id, title,
  company, location, skills, experience, salary, coalesce(CAST(trunc(salary_min) AS BIGINT), 0) AS salary_min,
  coalesce(CAST(trunc(salary_max) AS BIGINT), 0) AS salary_max, description, url, category,
  coalesce(posted_date, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS posted_date,
  TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at
  FROM flat WHERE regexp_replace(job_id, '^\s+|\s+$', '', 'g') <> '')
SELECT * FROM conformed
