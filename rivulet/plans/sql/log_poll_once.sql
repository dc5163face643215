WITH polled AS (SELECT * FROM log_info WHERE create_timestamp > 1741132800)
SELECT id, loginfo, create_timestamp, (SELECT max(create_timestamp) FROM polled) AS next_cursor
FROM polled ORDER BY id
