-- needs: parse_national_counts, practice_exception_rates
WITH p AS (SELECT ind_code, ach_date, num, den, pca, true AS here FROM parse_national_counts),
s AS (SELECT ind_code, ach_date, num, den, pca, true AS here FROM practice_exception_rates WHERE ind_code IS NOT NULL)
SELECT coalesce(p.ind_code, s.ind_code) AS ind_code, coalesce(p.ach_date, s.ach_date) AS ach_date,
       p.num AS published_num, p.den AS published_den, p.pca AS published_pca,
       s.num AS submitted_num, s.den AS submitted_den, s.pca AS submitted_pca,
       CASE WHEN p.den <> 0 THEN s.den / p.den END AS den_share,
       CASE WHEN s.here IS NULL THEN 'only published' WHEN p.here IS NULL THEN 'only submitted'
            WHEN p.num IS NOT DISTINCT FROM s.num AND p.den IS NOT DISTINCT FROM s.den
             AND p.pca IS NOT DISTINCT FROM s.pca THEN 'equal' ELSE 'differs' END AS status
FROM p FULL JOIN s ON p.ind_code = s.ind_code AND p.ach_date = s.ach_date
