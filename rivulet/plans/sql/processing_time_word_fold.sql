WITH lines AS (
  SELECT line_id, arrival_time, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '([ \t\n\x0B\f\r]+)$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(value, '([ \t\n\x0B\f\r]+)$', ''), '[ \t\n\x0B\f\r]+') END AS toks FROM text_lines
),
words AS (
  SELECT line_id, arrival_time, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS word
  FROM lines
),
stamped AS (SELECT word, epoch_us(arrival_time) AS t FROM words),
slots AS (
  SELECT word, (floor(t / 2000000) * 2000000)::BIGINT - k * 2000000 AS s
  FROM stamped, range(0, 3) r(k)
  WHERE (floor(t / 2000000) * 2000000)::BIGINT - k * 2000000 + 5000000 > t
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, word, 10 * count(*) - 9 AS fold
FROM slots GROUP BY s, word
