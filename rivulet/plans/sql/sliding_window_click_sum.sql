WITH c AS (SELECT *, epoch_us(event_time) AS t FROM click_events),
slots AS (
  SELECT name, seq, data, timestamp, (floor(t / 2000000) * 2000000)::BIGINT - k * 2000000 AS s
  FROM c, range(0, 3) r(k)
  WHERE (floor(t / 2000000) * 2000000)::BIGINT - k * 2000000 + 5000000 > t
)
SELECT name, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       CAST(sum(data) AS BIGINT) AS total_data, arg_max(timestamp, seq) AS last_timestamp
FROM slots GROUP BY name, s
