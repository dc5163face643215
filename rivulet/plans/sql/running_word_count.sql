WITH lines AS (
  SELECT line_id, arrival_time, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '([ \t\n\x0B\f\r]+)$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(value, '([ \t\n\x0B\f\r]+)$', ''), '[ \t\n\x0B\f\r]+') END AS toks FROM text_lines
),
words AS (
  SELECT line_id, arrival_time, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS word
  FROM lines
)
SELECT line_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_count
FROM words
