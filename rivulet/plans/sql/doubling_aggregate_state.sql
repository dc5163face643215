SELECT seq, name, CAST(data AS BIGINT) * 2 AS result FROM click_events
