-- Reference result of the company_hiring_velocity report, as DuckDB SQL over the tables as views.
WITH w AS (SELECT company, posted_date FROM job_postings
  WHERE posted_date >= TIMESTAMPTZ '2025-07-03 00:00:00+00' AND company IS NOT NULL),
c AS (SELECT company, count(*) FILTER (WHERE posted_date >= TIMESTAMPTZ '2025-10-02 00:00:00+00') AS recent_postings,
  count(*) FILTER (WHERE posted_date < TIMESTAMPTZ '2025-10-02 00:00:00+00') AS previous_postings FROM w GROUP BY company)
SELECT company, recent_postings, previous_postings, round_even(recent_postings / 13.0, 2) AS weekly_rate,
  recent_postings - previous_postings AS change,
  CASE WHEN previous_postings > 0 THEN round_even(recent_postings / previous_postings - 1, 4) END AS growth
FROM c ORDER BY recent_postings DESC, company
