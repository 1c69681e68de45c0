-- Reference result of the latest_jobs report, as DuckDB SQL over the tables as views.
SELECT CAST(row_number() OVER (ORDER BY posted_date DESC, job_id) AS INTEGER) AS rank, job_id, title, company,
  location, posted_date FROM job_postings QUALIFY rank <= 10000
