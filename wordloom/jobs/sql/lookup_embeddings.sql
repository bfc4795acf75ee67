SELECT seq_id, pos, token, width,
       list_sum(list_transform(vector, lambda value, i: i * value)) / width AS checksum
FROM lines LEFT JOIN lexicon USING (token)
