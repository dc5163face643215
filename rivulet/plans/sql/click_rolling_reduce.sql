SELECT seq, name, CAST(sum(data) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total, timestamp AS last_timestamp
FROM click_events
