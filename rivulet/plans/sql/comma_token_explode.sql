WITH lines AS (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(,)+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(value, '(,)+$', ''), ',') END AS items FROM text_lines)
SELECT line_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item FROM lines
