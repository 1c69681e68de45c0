-- Reference result of the filter_city report, as DuckDB SQL over the tables as views.
SELECT * FROM job_postings
