-- Reference result of the page_jobs report, as DuckDB SQL over the tables as views.
SELECT row_number() OVER (ORDER BY posted_date DESC, job_id) AS rank, job_id, title, company, location,
  posted_date, count(*) OVER () AS total, CAST(ceil(count(*) OVER () / 20.0) AS BIGINT) AS pages
FROM job_postings QUALIFY rank <= 20
