SELECT token, count(*) AS estimate FROM lines ANTI JOIN lexicon USING (token) GROUP BY token
QUALIFY estimate >= 0.0045::DOUBLE * sum(count(*)) OVER ()
