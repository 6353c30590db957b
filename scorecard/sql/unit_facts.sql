-- needs: clean_measures, build_organisation
WITH facts AS (
    SELECT c.ach_date, c.org_code AS practice_cd, s.ind_code, c.num, c.den, c.pca
    FROM clean_measures c LEFT JOIN scheme_rules s ON c.src_code = s.src_code
    JOIN build_organisation o ON c.org_code = o.practice_cd
), grid AS (
    SELECT d.ach_date, p.practice_cd, i.ind_code
    FROM (SELECT DISTINCT ach_date FROM clean_measures) d
    CROSS JOIN (SELECT DISTINCT practice_cd FROM build_organisation) p
    CROSS JOIN (SELECT DISTINCT ind_code FROM scheme_rules) i
)
SELECT g.ach_date, g.practice_cd, g.ind_code, f.num, f.den, f.pca, f.den IS NOT NULL AS submit_status
FROM grid g LEFT JOIN facts f
  ON g.ach_date = f.ach_date AND g.practice_cd = f.practice_cd AND g.ind_code = f.ind_code
