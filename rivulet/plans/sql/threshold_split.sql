SELECT seq, name, data, CASE WHEN data <= 2 THEN 'main' ELSE 'side' END AS branch FROM click_events
