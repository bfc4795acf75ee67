WITH starts AS (
    SELECT *, unnest(range(len(vectors) - 9))::INT AS start_pos
    FROM vector_rows WHERE len(vectors[1]) = 50
), samples AS (
    SELECT row_id, start_pos, vectors[start_pos + 1:start_pos + 10] AS v, flatten(v) AS flat
    FROM starts
)
SELECT row_id, start_pos,
       [flat[10 * d + 1:10 * d + 10] FOR d IN range(50)] AS reshaped,
       [[flat[50 * t + d + 1] FOR t IN range(10)] FOR d IN range(50)] AS transposed,
       [[0::DOUBLE FOR t IN range(10)] FOR d IN range(50)] AS labels
FROM samples WHERE len([1 FOR vector IN v IF len(vector) = 50]) = 10
