-- needs: clean_measures, build_organisation
WITH facts AS (
    SELECT c.ach_date, o.network_cd, s.ind_code, c.num, c.den, c.pca
    FROM clean_measures c LEFT JOIN scheme_rules s ON c.src_code = s.src_code
    JOIN build_organisation o ON c.org_code = o.practice_cd
), agg AS (
    SELECT ach_date, network_cd, ind_code, sum(num) AS num, sum(den) AS den, sum(pca) AS pca
    FROM facts GROUP BY ach_date, network_cd, ind_code
), grid AS (
    SELECT d.ach_date, n.network_cd, i.ind_code
    FROM (SELECT DISTINCT ach_date FROM clean_measures) d
    CROSS JOIN (SELECT DISTINCT network_cd FROM build_organisation) n
    CROSS JOIN (SELECT DISTINCT ind_code FROM scheme_rules) i
)
SELECT g.ach_date, g.network_cd, g.ind_code, a.num, a.den, a.pca, a.den IS NOT NULL AS submit_status
FROM grid g LEFT JOIN agg a
  ON g.ach_date = a.ach_date AND g.network_cd = a.network_cd AND g.ind_code = a.ind_code
