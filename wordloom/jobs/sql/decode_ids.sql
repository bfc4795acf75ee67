SELECT prompt_id, step, class_index, token_id, token AS word
FROM picks JOIN vocabulary ON token_id = class_index % (SELECT count(*) FROM vocabulary)
