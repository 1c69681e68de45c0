-- Reference result of the tag_skills report, as DuckDB SQL over the tables as views.
WITH x AS (SELECT page_id, unnest(results) AS item,
  CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position FROM fetched_pages),
y AS (SELECT page_id, position, lower(coalesce(item.title, '')) AS t, lower(coalesce(item.description, '')) AS d,
  lower(coalesce(item.category.label, '')) AS c FROM x),
z AS (SELECT page_id, position, t, list_slice(list_filter(['Python', 'Java', 'JavaScript', 'React', 'Node.js',
  'Angular', 'Vue.js', 'Django', 'Flask', 'Spring Boot', 'AWS', 'Azure', 'Docker', 'Kubernetes', 'SQL', 'MongoDB',
  'PostgreSQL', 'Machine Learning', 'AI', 'Data Science', 'DevOps', 'CI/CD', 'Git', 'REST API', 'Microservices',
  'Agile', 'Scrum', 'HTML', 'CSS', 'TypeScript', 'C++', 'C#', '.NET', 'PHP', 'Ruby', 'Go', 'Rust', 'Swift',
  'Kotlin', 'TensorFlow', 'PyTorch', 'Spark', 'Hadoop', 'Tableau', 'Power BI'],
  lambda s: contains(d, lower(s)) OR contains(t, lower(s)) OR contains(c, lower(s))), 1, 10) AS found FROM y)
SELECT page_id, position, CASE
  WHEN len(found) > 0 THEN array_to_string(found, ', ')
  WHEN contains(t, 'software') OR contains(t, 'developer') THEN 'Python, JavaScript, SQL'
  WHEN contains(t, 'data') THEN 'Python, SQL, Data Science'
  ELSE '' END AS skills
FROM z
