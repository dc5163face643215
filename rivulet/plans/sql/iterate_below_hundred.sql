SELECT seq, CAST(s AS INTEGER) AS step, CAST(data + s AS INTEGER) AS value
FROM click_events, generate_series(0, greatest(99 - CAST(data AS BIGINT), 0)) g(s)
