SELECT ind_code, CAST(fiscal_month AS INTEGER) AS fiscal_month, rule,
       CASE WHEN growth IS NULL OR trim(growth) IN ('', 'NULL', 'n/a') THEN NULL
            ELSE TRY_CAST(trim(growth) AS DOUBLE) END AS growth
FROM projection_rules
