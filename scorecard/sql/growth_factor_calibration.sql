-- needs: national_rate_trend
WITH y AS (
    SELECT ind_code, ach_date, rate, ((((ach_date // 100) % 100) - 4 + 12) % 12) + 1 AS fiscal_month
    FROM national_rate_trend WHERE ach_date BETWEEN 20220430 AND 20230331
), c AS (SELECT ind_code, rate AS close_rate FROM y WHERE ach_date = 20230331)
SELECT y.ind_code, CAST(y.fiscal_month AS INTEGER) AS fiscal_month, c.close_rate / nullif(y.rate, 0) AS factor
FROM y LEFT JOIN c ON y.ind_code = c.ind_code
WHERE y.fiscal_month BETWEEN 5 AND 12
