-- Reference result of the filter_recent report, as DuckDB SQL over the tables as views.
SELECT * FROM job_postings WHERE posted_date >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
