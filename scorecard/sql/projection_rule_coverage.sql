-- needs: report_date, read_rule_lookups
WITH fm AS (SELECT ((((report_date // 100) % 100) - 4 + 12) % 12) + 1 AS m FROM report_date),
r AS (SELECT * FROM read_rule_lookups WHERE fiscal_month = (SELECT m FROM fm)),
s AS (
    SELECT DISTINCT k.ind_code,
           EXISTS (SELECT 1 FROM r WHERE r.ind_code = k.ind_code
                   AND (r.rule = 'W_GROWTH' OR (r.rule = 'C_GROWTH' AND r.growth IS NOT NULL))) AS usable,
           EXISTS (SELECT 1 FROM r WHERE r.ind_code = k.ind_code AND r.rule = 'C_GROWTH') AS growth_rule
    FROM scheme_rules k
)
SELECT ind_code, CAST((SELECT m FROM fm) AS INTEGER) AS fiscal_month,
       CASE WHEN growth_rule THEN 'no factor' ELSE 'no rule' END AS problem
FROM s WHERE NOT usable
