WITH lines AS (SELECT line_id, CASE WHEN ('demo' || value) = '' THEN [''] WHEN regexp_replace(('demo' || value), '(,)+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(('demo' || value), '(,)+$', ''), ',') END AS items FROM text_lines),
items AS (SELECT line_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item FROM lines),
routed AS (
  SELECT line_id, position,
         CASE WHEN strpos(item, ':') > 0 THEN split_part(item, ':', 1) ELSE item || '.txt' END AS token
  FROM items
)
SELECT line_id, position, token FROM routed WHERE length(token) % 2 = 0
