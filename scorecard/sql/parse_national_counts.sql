WITH t AS (
    SELECT ind_code, CAST(ach_date AS INTEGER) AS ach_date,
           regexp_replace(num, '[\s,]', '', 'g') AS n, regexp_replace(den, '[\s,]', '', 'g') AS d,
           regexp_replace(pca, '[\s,]', '', 'g') AS p
    FROM national_counts
)
SELECT ind_code, ach_date,
       CASE WHEN regexp_full_match(n, '[0-9]+') THEN CAST(n AS BIGINT) END AS num,
       CASE WHEN regexp_full_match(d, '[0-9]+') THEN CAST(d AS BIGINT) END AS den,
       CASE WHEN regexp_full_match(p, '[0-9]+') THEN CAST(p AS BIGINT) END AS pca
FROM t
