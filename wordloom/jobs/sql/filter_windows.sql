SELECT seq_id, start_pos, (10 - count(width))::INT AS n_unknown,
       (count(*) FILTER (width < 50))::INT AS n_narrow,
       CASE WHEN n_unknown > 0 THEN 'unknown_token'
            WHEN bool_or(slot = 0 AND width < 50) THEN 'narrow_first'
            WHEN n_narrow > 0 THEN 'ragged' ELSE 'ok' END AS verdict
FROM window_slots GROUP BY seq_id, start_pos
