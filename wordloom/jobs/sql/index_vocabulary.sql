SELECT token, token_id FROM vocabulary
