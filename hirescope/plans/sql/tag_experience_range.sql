-- Reference result of the tag_experience_range report, as DuckDB SQL over the tables as views.
WITH n AS (SELECT profile_id, experience AS e, regexp_extract_all(experience, '[0-9]+') AS nums
  FROM candidate_profiles)
SELECT profile_id,
  CASE WHEN e IS NULL OR e = '' THEN NULL WHEN len(nums) >= 1 THEN CAST(nums[1] AS INTEGER)
       WHEN contains(lower(e), 'fresher') OR contains(lower(e), 'entry') THEN 0
       WHEN contains(lower(e), 'senior') OR contains(lower(e), 'lead') THEN 5 ELSE 2 END AS min_years,
  CASE WHEN e IS NULL OR e = '' THEN NULL WHEN len(nums) >= 2 THEN CAST(nums[2] AS INTEGER)
       WHEN len(nums) = 1 THEN CAST(nums[1] AS INTEGER) + 2
       WHEN contains(lower(e), 'fresher') OR contains(lower(e), 'entry') THEN 2
       WHEN contains(lower(e), 'senior') OR contains(lower(e), 'lead') THEN 10 ELSE 5 END AS max_years
FROM n
