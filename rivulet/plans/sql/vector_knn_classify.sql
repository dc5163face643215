WITH points AS (
  SELECT vec_id, embedding::DOUBLE[] AS v, label FROM embeddings
  WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)
    AND len([x FOR x IN embedding IF isnan(x) OR isinf(x)]) = 0
),
near AS (
  SELECT q.vec_id, t.vec_id AS other, t.label,
         row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.v, t.v), t.vec_id) AS place
  FROM points q JOIN points t ON len(q.v) = len(t.v) AND q.vec_id <> t.vec_id AND t.label IS NOT NULL
),
found AS (SELECT vec_id, list(other ORDER BY place) AS neighbours FROM near WHERE place <= 4 GROUP BY vec_id),
votes AS (SELECT vec_id, label, count(*) AS n FROM near WHERE place <= 4 GROUP BY vec_id, label),
best AS (SELECT vec_id, label, row_number() OVER (PARTITION BY vec_id ORDER BY n DESC, label) AS place FROM votes)
SELECT p.vec_id, p.label, coalesce(f.neighbours, []::BIGINT[]) AS neighbours, b.label AS predicted_label
FROM points p LEFT JOIN found f USING (vec_id) LEFT JOIN best b ON b.vec_id = p.vec_id AND b.place = 1
