SELECT slot::INT AS slot, i::INT AS dim, count(*) AS n_values, avg(value) AS mean_value,
       stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value,
       pe AS position_value
FROM window_slots JOIN windows USING (seq_id, start_pos) JOIN encoded USING (token, slot)
WHERE is_complete GROUP BY ALL
