WITH ordered AS (
  SELECT name, data, event_time AT TIME ZONE 'UTC' AS t, seq,
         coalesce(lag(data) OVER (PARTITION BY name ORDER BY event_time, seq), 0) AS prev
  FROM click_events
),
flagged AS (
  SELECT *, CASE WHEN data < prev THEN 1 ELSE 0 END AS fall, data > prev AS rise FROM ordered
),
runs AS (
  SELECT *, sum(fall) OVER (PARTITION BY name ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
),
per_run AS (
  SELECT name, run,
         arg_min(t, (t, seq)) FILTER (WHERE rise) AS rise_time,
         arg_min(t, (t, seq)) FILTER (WHERE fall = 1) AS start_time
  FROM runs GROUP BY name, run
)
SELECT a.name, a.rise_time + INTERVAL 1 SECOND AS alarm_time
FROM per_run a LEFT JOIN per_run b ON a.name IS NOT DISTINCT FROM b.name AND b.run = a.run + 1
WHERE a.rise_time IS NOT NULL
  AND (b.start_time IS NULL OR b.start_time > a.rise_time + INTERVAL 1 SECOND)
