WITH versions AS (
    SELECT token, lexicon.vector[:50] AS old_vector,
           coalesce(winning_updates.vector, lexicon.vector)[:50] AS new_vector
    FROM lexicon FULL JOIN winning_updates USING (token)
), sums AS (
    SELECT token, slot, old_vector IS DISTINCT FROM new_vector AS differs,
           sum((50 * slot + i + 1) * (old_vector[i + 1] + pe)) AS old_sum,
           sum((50 * slot + i + 1) * (new_vector[i + 1] + pe)) AS new_sum
    FROM versions, encodings GROUP BY ALL
)
SELECT seq_id, start_pos, if(count(old_sum) = 10, 'changed', 'added') AS change,
       if(count(old_sum) = 10, sum(old_sum) / 500, NULL) AS old_checksum,
       sum(new_sum) / 500 AS new_checksum
FROM window_slots JOIN sums USING (token, slot)
GROUP BY ALL HAVING count(*) = 10 AND bool_or(differs)
