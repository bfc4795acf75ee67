SELECT prompt_id, pos, word FROM words
