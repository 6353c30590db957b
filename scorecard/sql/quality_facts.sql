-- needs: clean_measures, build_organisation
WITH recent AS (
    SELECT ach_date, CAST(1 - row_number() OVER (ORDER BY ach_date DESC) AS INTEGER) AS o
    FROM (SELECT DISTINCT ach_date FROM clean_measures) ORDER BY ach_date DESC LIMIT 2
), codes AS (
    SELECT DISTINCT src_code FROM clean_measures WHERE ach_date IN (SELECT ach_date FROM recent)
), ind AS (
    SELECT c.src_code, s.ind_code FROM codes c LEFT JOIN scheme_rules s ON c.src_code = s.src_code
), grid AS (
    SELECT o.network_cd, o.network_nm, o.practice_cd, o.practice_nm, i.src_code, i.ind_code, r.o, r.ach_date
    FROM build_organisation o CROSS JOIN ind i CROSS JOIN recent r
)
SELECT g.network_cd, g.network_nm, g.practice_cd, g.practice_nm, g.ind_code, g.o AS "offset", g.ach_date,
       c.num, c.den, c.pca,
       coalesce(c.num = 0, false) AS num_zero, c.num IS NULL AS num_null,
       coalesce(c.den = 0, false) AS den_zero, c.den IS NULL AS den_null
FROM grid g LEFT JOIN clean_measures c
  ON c.org_code = g.practice_cd AND c.src_code = g.src_code AND c.ach_date = g.ach_date
