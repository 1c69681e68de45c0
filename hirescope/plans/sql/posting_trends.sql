-- Reference result of the posting_trends report, as DuckDB SQL over the tables as views.
WITH c AS (SELECT CAST(posted_date AS DATE) AS d FROM job_postings WHERE posted_date >= TIMESTAMPTZ '2025-10-03 00:00:00+00'),
cal AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2025-10-03', DATE '2026-01-02', INTERVAL 1 DAY) t(x)
  WHERE (SELECT count(*) FROM c) > 0)
SELECT cal.date, count(c.d) AS count FROM cal LEFT JOIN c ON c.d = cal.date GROUP BY cal.date
