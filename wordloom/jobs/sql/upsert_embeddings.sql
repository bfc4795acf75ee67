SELECT token, coalesce(winner.vector, lexicon.vector) AS vector, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN lexicon.vector IS NULL THEN 'inserted'
            WHEN winner.vector = lexicon.vector THEN 'unchanged' ELSE 'updated' END AS action
FROM lexicon FULL JOIN winning_updates winner USING (token)
