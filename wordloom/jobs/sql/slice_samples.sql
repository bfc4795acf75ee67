WITH starts AS (
    SELECT *, unnest(range(len(vectors) - 9))::INT AS start_pos
    FROM vector_rows WHERE len(vectors[1]) = 50
), slots AS (
    SELECT row_id, start_pos, slot, vectors[start_pos + slot + 1] AS vector
    FROM starts, range(10) slots(slot)
)
SELECT row_id, start_pos, bool_and(coalesce(len(vector), 0) = 50) AS regular,
       coalesce(sum((50 * slot + i + 1) * vector[i + 1]), 0) / 500 AS checksum
FROM slots, range(50) dims(i) GROUP BY ALL
