-- needs: group_achievement, year_end_projection, date_dimension
WITH j AS (
    SELECT g.ach_date, g.network_cd, g.ind_code, d.fiscal_year,
           CAST(s.lower AS DOUBLE) AS lt, CAST(s.upper AS DOUBLE) AS ut, g.rate, y.proj
    FROM group_achievement g
    JOIN year_end_projection y ON g.ach_date = y.ach_date AND g.network_cd = y.network_cd AND g.ind_code = y.ind_code
    JOIN date_dimension d ON g.ach_date = d.ach_date
    LEFT JOIN scheme_rules s ON g.ind_code = s.ind_code
)
SELECT ach_date, network_cd, ind_code, fiscal_year, lt, ut,
       CASE WHEN rate IS NULL THEN NULL WHEN rate >= ut THEN 1.0 WHEN rate <= lt THEN 0.0
            ELSE (rate - lt) / (ut - lt) END AS score,
       CASE WHEN proj IS NULL THEN NULL WHEN proj >= ut THEN 1.0 WHEN proj <= lt THEN 0.0
            ELSE (proj - lt) / (ut - lt) END AS score_proj
FROM j
