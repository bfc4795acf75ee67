SELECT (SELECT count(*) FROM lexicon) AS n_embeddings,
       (SELECT count(*) FROM lines) AS n_tokens,
       (SELECT count(*) FROM lines JOIN lexicon USING (token)) AS n_known,
       (SELECT count(DISTINCT seq_id) FROM lines) AS n_sequences,
       (SELECT count(*) FROM windows) AS n_windows,
       (SELECT count(*) FROM windows WHERE is_complete) AS n_complete,
       (SELECT count(*) FROM examples) AS n_examples
