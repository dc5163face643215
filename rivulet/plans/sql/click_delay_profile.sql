WITH behind AS (
  SELECT greatest(0, epoch_us(max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                     - epoch_us(event_time)) AS us
  FROM click_events
), profile AS (
  SELECT (coalesce(us, 0) + 999999) // 1000000 AS delay_s, count(*) AS clicks FROM behind GROUP BY ALL
)
SELECT delay_s, clicks, CAST(sum(clicks) OVER (ORDER BY delay_s) AS DOUBLE) / (SELECT count(*) FROM click_events) AS covered
FROM profile
