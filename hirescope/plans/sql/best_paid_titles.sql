-- Reference result of the best_paid_titles report, as DuckDB SQL over the tables as views.
WITH rules(prio, city, kw) AS (VALUES
  (1, 'Mumbai', 'mumbai'), (1, 'Mumbai', 'powai'), (1, 'Mumbai', 'goregaon'), (1, 'Mumbai', 'andheri'),
  (1, 'Mumbai', 'charni'), (1, 'Mumbai', 'prabhadevi'), (1, 'Mumbai', 'trombay'), (1, 'Mumbai', 'nana peth'),
  (2, 'Bangalore', 'bangalore'), (2, 'Bangalore', 'madivala'), (2, 'Bangalore', 'muthusandra'),
  (2, 'Bangalore', 'banasavangee'),
  (3, 'Hyderabad', 'hyderabad'), (3, 'Hyderabad', 'kyasaram'),
  (4, 'Pune', 'pune'), (4, 'Pune', 'baner'), (4, 'Pune', 'vadgaon'), (4, 'Pune', 'hadapsar'), (4, 'Pune', 'warje'),
  (5, 'Chennai', 'chennai'), (5, 'Chennai', 'injambakkam'), (5, 'Chennai', 'chintadripet'),
  (5, 'Chennai', 'ttti taramani'), (5, 'Chennai', 'egmore'), (5, 'Chennai', 'gopalapuram'),
  (6, 'Delhi', 'delhi'), (6, 'Delhi', 'chandni chowk'), (6, 'Delhi', 'timarpur'), (6, 'Delhi', 'jeevan park'),
  (6, 'Delhi', 'lajpat nagar'), (6, 'Delhi', 'sarita vihar'), (6, 'Delhi', 'sansad marg'),
  (7, 'Remote', 'remote'), (8, 'India', 'india')),
j AS (SELECT p.*, coalesce(
    (SELECT r.city FROM rules r WHERE contains(lower(p.location), r.kw) ORDER BY r.prio LIMIT 1),
    CASE WHEN p.location IS NULL THEN 'Unknown' ELSE 'Other' END) AS city
  FROM job_postings p),
s AS (SELECT title, (salary_min + salary_max) / 2.0 AS mid FROM j
  WHERE posted_date >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND city IN ('Bangalore', 'Remote') AND salary_min > 0 AND salary_max > 0)
SELECT title, round_even(avg(mid), 0) AS avg_salary, round_even(median(mid), 0) AS median_salary,
  round_even(min(mid), 0) AS min_salary, round_even(max(mid), 0) AS max_salary, count(*) AS job_count
FROM s GROUP BY title ORDER BY avg_salary DESC, title LIMIT 10
