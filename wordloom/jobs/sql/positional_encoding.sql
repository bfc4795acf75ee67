WITH angles AS (
    SELECT pos, i, pos / pow(10000, 2 * (i - i % 2) / 50) AS doubled,
           pos / pow(10000, (i - i % 2) / 50) AS standard
    FROM (SELECT DISTINCT pos FROM token_lines), range(50) dims(i)
)
SELECT pos, sum((i + 1) * if(i % 2 = 0, sin(doubled), cos(doubled))) / 50 AS doubled_checksum,
       sum((i + 1) * if(i % 2 = 0, sin(standard), cos(standard))) / 50 AS standard_checksum
FROM angles GROUP BY pos
