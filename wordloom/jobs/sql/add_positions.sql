SELECT row_id, list_transform(vectors, lambda vector, t: list_transform(vector[:50], lambda value, i:
    round(value + CASE WHEN i % 2 = 1 THEN sin((t - 1) / pow(10000, 2 * (i - 1) / 50))
                       ELSE cos((t - 1) / pow(10000, 2 * (i - 2) / 50)) END, 9)
)) AS encoded
FROM vector_rows
