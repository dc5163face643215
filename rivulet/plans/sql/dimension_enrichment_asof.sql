WITH p AS (
  SELECT seq, channel, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(,)+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(value, '(,)+$', ''), ',') END AS f FROM socket_lines
),
parsed AS (
  SELECT seq, channel,
         (channel = 'main' AND len(f) >= 2) OR (channel = 'dim' AND len(f) >= 3) AS valid, f
  FROM p
),
typed AS (
  SELECT seq, channel,
         CASE WHEN valid THEN f[1] END AS id,
         CASE WHEN valid AND channel = 'main' THEN f[2] END AS name,
         CASE WHEN valid AND channel = 'dim' THEN f[2] END AS age,
         CASE WHEN valid AND channel = 'dim' THEN f[3] END AS city,
         coalesce(valid, false) AS valid
  FROM parsed
),
m AS (SELECT seq, id, name FROM typed WHERE valid AND channel = 'main'),
d AS (SELECT seq, id, age, city FROM typed WHERE valid AND channel = 'dim')
SELECT m.seq, m.id, m.name, d.age, d.city,
       concat_ws(',', m.id, m.name, coalesce(d.age, 'null'), coalesce(d.city, 'null')) AS line
FROM m ASOF LEFT JOIN d ON m.id = d.id AND m.seq > d.seq
