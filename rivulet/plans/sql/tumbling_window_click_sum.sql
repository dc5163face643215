WITH slots AS (
  SELECT name, seq, data, timestamp, (floor(epoch_us(event_time) / 5000000) * 5000000)::BIGINT AS s FROM click_events
)
SELECT name, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       CAST(sum(data) AS BIGINT) AS total_data, arg_max(timestamp, seq) AS last_timestamp
FROM slots GROUP BY name, s
