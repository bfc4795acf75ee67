SELECT seq_id, start_pos, written_at::DATE AS added_on, tokens, checksum
FROM windows WHERE is_complete
