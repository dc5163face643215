WITH marked AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY name ORDER BY event_time, seq) > INTERVAL 30 MINUTE AS opens
  FROM click_events
), numbered AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY event_time, seq) AS session
  FROM marked
)
SELECT name, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS clicks,
       CAST(sum(data) AS BIGINT) AS total_data
FROM numbered GROUP BY name, session
