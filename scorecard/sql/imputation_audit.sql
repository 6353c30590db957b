-- needs: group_achievement, date_dimension, national_rates
WITH r AS (
    SELECT g.network_cd, g.ind_code, d."offset" AS o, g.rate
    FROM group_achievement g JOIN date_dimension d ON g.ach_date = d.ach_date WHERE d."offset" >= -3
), m AS (
    SELECT network_cd, ind_code,
           max(CASE WHEN o = 0 THEN rate END) AS m0, max(CASE WHEN o = -1 THEN rate END) AS m1,
           max(CASE WHEN o = -2 THEN rate END) AS m2, max(CASE WHEN o = -3 THEN rate END) AS m3
    FROM r GROUP BY network_cd, ind_code
), n AS (
    SELECT ind_code,
           max(CASE WHEN "offset" = 0 THEN rate END) AS n0, max(CASE WHEN "offset" = -1 THEN rate END) AS n1,
           max(CASE WHEN "offset" = -2 THEN rate END) AS n2, max(CASE WHEN "offset" = -3 THEN rate END) AS n3
    FROM national_rates GROUP BY ind_code
), j AS (
    SELECT m.*, n.n0, n.n1, n.n2, n.n3,
           m0 IS NULL AND m1 IS NULL AND m2 IS NULL AND m3 IS NULL AS none
    FROM m LEFT JOIN n ON m.ind_code = n.ind_code
)
SELECT network_cd, ind_code, m0, m1, m2, m3, n0, n1, n2, n3,
       CASE WHEN none THEN n0 ELSE coalesce(m0, (coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0))
            / nullif(CAST(m1 IS NOT NULL AS INT) + CAST(m2 IS NOT NULL AS INT) + CAST(m3 IS NOT NULL AS INT), 0)) END AS f0,
       CASE WHEN none THEN n1 ELSE coalesce(m1, (coalesce(m0, 0) + coalesce(m2, 0) + coalesce(m3, 0))
            / nullif(CAST(m0 IS NOT NULL AS INT) + CAST(m2 IS NOT NULL AS INT) + CAST(m3 IS NOT NULL AS INT), 0)) END AS f1,
       CASE WHEN none THEN n2 ELSE coalesce(m2, (coalesce(m0, 0) + coalesce(m1, 0) + coalesce(m3, 0))
            / nullif(CAST(m0 IS NOT NULL AS INT) + CAST(m1 IS NOT NULL AS INT) + CAST(m3 IS NOT NULL AS INT), 0)) END AS f2,
       CASE WHEN none THEN n3 ELSE coalesce(m3, (coalesce(m0, 0) + coalesce(m1, 0) + coalesce(m2, 0))
            / nullif(CAST(m0 IS NOT NULL AS INT) + CAST(m1 IS NOT NULL AS INT) + CAST(m2 IS NOT NULL AS INT), 0)) END AS f3
FROM j
