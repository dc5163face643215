SELECT line_id, value, arrival_time AT TIME ZONE 'UTC' AS arrival_time FROM text_lines
