SELECT seq, data, CAST(((data % 2 + 2) % 2) % 4 AS INTEGER) AS partition_id FROM click_events
