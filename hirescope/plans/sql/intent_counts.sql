-- Reference result of the intent_counts report, as DuckDB SQL over the tables as views.
WITH m AS (SELECT conv_id, user_id, CAST(ts AS DATE) AS date, lower(coalesce(text, '')) AS t FROM chat_messages),
x AS (SELECT date, CASE
  WHEN contains(t, 'salary') OR contains(t, 'pay') OR contains(t, 'compensation') OR contains(t, 'ctc')
    OR contains(t, 'package') THEN 'salary_info'
  WHEN contains(t, 'skill') OR contains(t, 'trending') OR contains(t, 'in-demand') OR contains(t, 'learn')
    THEN 'skill_trends'
  WHEN contains(t, 'company') OR contains(t, 'companies') OR contains(t, 'hiring') OR contains(t, 'employer')
    THEN 'company_info'
  WHEN contains(t, 'role') OR contains(t, 'job') OR contains(t, 'position') OR contains(t, 'career')
    OR contains(t, 'transition') THEN 'role_info'
  WHEN contains(t, 'location') OR contains(t, 'city') OR contains(t, 'bangalore') OR contains(t, 'hyderabad')
    OR contains(t, 'mumbai') OR contains(t, 'delhi') OR contains(t, 'pune') THEN 'location_info'
  WHEN contains(t, 'hello') OR contains(t, 'hi') OR contains(t, 'hey') THEN 'greeting'
  ELSE 'general' END AS intent, conv_id, user_id FROM m)
SELECT date, intent, count(*) AS messages, count(DISTINCT conv_id) AS conversations, count(DISTINCT user_id) AS users
FROM x GROUP BY date, intent
