-- Scores every query against every other vector.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: try_cast(floor(256 * x::DOUBLE) AS BIGINT)) AS steps
    FROM embeddings
    WHERE list_count(steps) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(q.steps, lambda x, place: x * c.steps[place])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
