WITH lines AS (SELECT line_id, regexp_extract_all('demo' || value, '[^ \t\n\x0B\f\r]+') AS words FROM text_lines),
words AS (SELECT line_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position, unnest(words) AS word FROM lines)
SELECT line_id, position, word FROM words WHERE length(word) % 2 = 0
