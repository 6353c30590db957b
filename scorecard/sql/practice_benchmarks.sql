-- needs: clean_measures, build_organisation, group_achievement, achievement_by_area, national_rate_trend
WITH p AS (SELECT max(ach_date) AS latest FROM clean_measures),
s AS (SELECT DISTINCT src_code, ind_code, CAST(lower AS DOUBLE) AS lt, CAST(upper AS DOUBLE) AS ut FROM scheme_rules),
c AS (SELECT c.org_code, s.ind_code, c.num, c.den FROM clean_measures c JOIN s ON c.src_code = s.src_code, p WHERE c.ach_date = p.latest),
o AS (SELECT DISTINCT network_cd, area_cd, practice_cd FROM build_organisation WHERE practice_cd IS NOT NULL),
g AS (
    SELECT o.*, s.ind_code, s.lt, s.ut, c.num, c.den,
           CASE WHEN c.den IS NULL THEN NULL WHEN c.den = 0 THEN 0.0 ELSE CASE WHEN c.num / c.den > 1 THEN 1.0 ELSE c.num / c.den END END AS rate
    FROM o CROSS JOIN s LEFT JOIN c ON o.practice_cd = c.org_code AND s.ind_code = c.ind_code
), other AS (
    SELECT g.network_cd, g.practice_cd, g.ind_code, sum(c.num) AS num, sum(c.den) AS den
    FROM (SELECT DISTINCT network_cd, practice_cd, ind_code FROM g) g
    JOIN build_organisation b ON b.network_cd = g.network_cd AND b.practice_cd <> g.practice_cd
    JOIN c ON b.practice_cd = c.org_code AND c.ind_code = g.ind_code GROUP BY ALL
), r AS (
    SELECT g.*, n.rate AS network_rate, a.rate AS area_rate, t.rate AS national_rate,
           CASE WHEN g.rate IS NOT NULL THEN 1 + (SELECT count(DISTINCT h.practice_cd) FROM g h
                WHERE h.network_cd = g.network_cd AND h.ind_code = g.ind_code AND h.rate > g.rate) END AS place,
           CASE WHEN x.den IS NULL THEN NULL WHEN x.den = 0 THEN 0.0 ELSE CASE WHEN x.num / x.den > 1 THEN 1.0 ELSE x.num / x.den END END AS rate_without
    FROM g CROSS JOIN p
    LEFT JOIN group_achievement n ON n.network_cd = g.network_cd AND n.ind_code = g.ind_code AND n.ach_date = p.latest
    LEFT JOIN achievement_by_area a ON a.area_cd IS NOT DISTINCT FROM g.area_cd AND a.ind_code = g.ind_code AND a.ach_date = p.latest
    LEFT JOIN national_rate_trend t ON t.ind_code = g.ind_code AND t.ach_date = p.latest
    LEFT JOIN other x ON x.network_cd = g.network_cd AND x.practice_cd = g.practice_cd AND x.ind_code = g.ind_code
)
SELECT network_cd, area_cd, practice_cd, ind_code, num, den, rate, network_rate, area_rate, national_rate, place, rate_without,
       round(CASE WHEN network_rate >= ut THEN 1.0 WHEN network_rate <= lt THEN 0.0 ELSE (network_rate - lt) / (ut - lt) END
             - CASE WHEN rate_without >= ut THEN 1.0 WHEN rate_without <= lt THEN 0.0 ELSE (rate_without - lt) / (ut - lt) END, 6) AS score_effect
FROM r
