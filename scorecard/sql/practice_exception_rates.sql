-- needs: clean_measures
WITH p AS (
    SELECT s.ind_code, c.ach_date, sum(c.num) AS num, sum(c.den) AS den, sum(c.pca) AS pca
    FROM clean_measures c LEFT JOIN scheme_rules s ON c.src_code = s.src_code
    GROUP BY s.ind_code, c.ach_date
)
SELECT ind_code, ach_date, num, den, pca, num / nullif(den, 0) AS ach,
       num / nullif(den + pca, 0) AS ach_prepca, pca / nullif(den + pca, 0) AS p_pca
FROM p
