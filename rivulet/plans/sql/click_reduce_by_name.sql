SELECT name, CAST(sum(data) AS BIGINT) AS total_data, arg_max(timestamp, seq) AS last_timestamp
FROM click_events GROUP BY name
