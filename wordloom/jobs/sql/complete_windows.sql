SELECT seq_id, start_pos, tokens FROM windows WHERE is_complete
