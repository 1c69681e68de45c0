-- Reference result of the experience_by_role report, as DuckDB SQL over the tables as views.
WITH roles AS (SELECT p.*, lower(coalesce(p.title, '')) || ' ' || lower(coalesce(p.skills, '')) AS c,
  regexp_replace(regexp_replace(lower(coalesce(p.title, '')),
    '^(senior|lead|staff|principal|sr\.|junior|associate|entry level|mid level)\s+', ''),
    '\s+(i{1,3}|iv|[1-4]|a|b)$', '') AS clean
  FROM job_postings p),
labelled AS (SELECT *, CASE
  WHEN contains(c, 'data scientist') THEN 'Data Scientist'
  WHEN contains(c, 'data engineer') THEN 'Data Engineer'
  WHEN contains(c, 'data analyst') THEN 'Data Analyst'
  WHEN contains(c, 'machine learning') OR contains(c, 'ml engineer') THEN 'ML Engineer'
  WHEN contains(c, 'full stack') OR contains(c, 'fullstack') THEN 'Full Stack Developer'
  WHEN contains(c, 'backend') OR contains(c, 'back-end') OR contains(c, 'back end') THEN 'Backend Developer'
  WHEN contains(c, 'frontend') OR contains(c, 'front-end') OR contains(c, 'front end') THEN 'Frontend Developer'
  WHEN contains(c, 'devops') THEN 'DevOps Engineer'
  WHEN contains(c, 'site reliability') OR contains(c, 'sre') THEN 'Site Reliability Engineer'
  WHEN contains(c, 'qa') OR contains(c, 'test') OR contains(c, 'quality assurance') THEN 'QA Engineer'
  WHEN (contains(c, 'java') AND NOT contains(c, 'javascript')) OR contains(c, 'javaee') OR contains(c, 'j2ee') THEN 'Java Developer'
  WHEN contains(c, 'python') OR contains(c, 'django') OR contains(c, 'flask') THEN 'Python Developer'
  WHEN contains(c, 'react native') THEN 'React Native Developer'
  WHEN contains(c, 'react') THEN 'React Developer'
  WHEN contains(c, 'angular') THEN 'Angular Developer'
  WHEN contains(c, 'vue') THEN 'Vue Developer'
  WHEN contains(c, 'node') THEN 'Node.js Developer'
  WHEN contains(c, '.net') OR contains(c, 'dotnet') OR contains(c, 'c#') THEN '.NET Developer'
  WHEN contains(c, 'php') OR contains(c, 'laravel') THEN 'PHP Developer'
  WHEN contains(c, 'ruby') OR contains(c, 'rails') THEN 'Ruby Developer'
  WHEN contains(c, 'golang') OR contains(c, 'go developer') THEN 'Go Developer'
  WHEN contains(c, 'rust') THEN 'Rust Developer'
  WHEN contains(c, 'flutter') OR contains(c, 'dart') THEN 'Flutter Developer'
  WHEN contains(c, 'android') OR contains(c, 'kotlin') THEN 'Android Developer'
  WHEN contains(c, 'ios') OR contains(c, 'swift') OR contains(c, 'objective-c') THEN 'iOS Developer'
  WHEN contains(c, 'mobile') THEN 'Mobile Developer'
  WHEN contains(c, 'mern') THEN 'MERN Stack Developer'
  WHEN contains(c, 'mean') THEN 'MEAN Stack Developer'
  WHEN contains(c, 'cloud') OR contains(c, 'aws') OR contains(c, 'azure') OR contains(c, 'gcp') THEN 'Cloud Engineer'
  WHEN contains(c, 'embedded') OR contains(c, 'firmware') THEN 'Embedded Engineer'
  WHEN contains(c, 'security') THEN 'Security Engineer'
  WHEN contains(c, 'architect') THEN 'Solutions Architect'
  WHEN contains(c, 'engineering manager') OR contains(c, 'development manager') THEN 'Engineering Manager'
  WHEN contains(c, 'tech lead') OR contains(c, 'technical lead') OR contains(c, 'team lead') THEN 'Technical Lead'
  WHEN contains(c, 'ui') OR contains(c, 'ux') OR contains(c, 'designer') THEN 'UI/UX Developer'
  WHEN contains(c, 'web') THEN 'Web Developer'
  WHEN contains(clean, 'software engineer') OR contains(clean, 'software developer') THEN 'Software Engineer'
  WHEN contains(c, 'programmer') THEN 'Software Engineer'
  ELSE array_to_string(list_transform(list_slice(list_filter(string_split_regex(clean, '\s+'), lambda w: w <> ''), 1, 4),
    lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') END AS role
  FROM roles)
SELECT role, experience AS experience_level, count(*) AS count FROM labelled WHERE experience IS NOT NULL
GROUP BY role, experience
