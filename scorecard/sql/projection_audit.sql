-- needs: imputation_audit, date_dimension, read_rule_lookups
WITH cal AS (
    SELECT fiscal_month, months_to_ye FROM date_dimension WHERE "offset" = 0
), rules AS (
    SELECT DISTINCT r.ind_code, r.rule, r.growth AS growth_factor
    FROM read_rule_lookups r WHERE r.fiscal_month = (SELECT fiscal_month FROM cal)
), b AS (
    SELECT i.network_cd, i.ind_code, (SELECT fiscal_month FROM cal) AS fiscal_month,
           (3.0 * (f0 - f1) + 2.0 * (f1 - f2) + 1.0 * (f2 - f3)) / 6.0 * (SELECT months_to_ye FROM cal) + f0 AS trend,
           r.growth_factor, f0 * r.growth_factor AS growth, r.rule
    FROM imputation_audit i LEFT JOIN rules r ON i.ind_code = r.ind_code
)
SELECT network_cd, ind_code, CAST(fiscal_month AS INTEGER) AS fiscal_month,
       trend, CASE WHEN trend > 1 THEN 1.0 ELSE trend END AS trend_capped,
       growth_factor, growth, CASE WHEN growth > 1 THEN 1.0 ELSE growth END AS growth_capped, rule
FROM b
