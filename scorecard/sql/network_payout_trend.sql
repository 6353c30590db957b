-- needs: performance_facts
WITH m AS (
    SELECT network_cd, fiscal_year, ach_date, sum(payout) AS payout, sum(payout_proj) AS payout_proj,
           sum(budget) AS budget
    FROM performance_facts GROUP BY network_cd, fiscal_year, ach_date
)
SELECT *,
       sum(payout) OVER (PARTITION BY network_cd, fiscal_year ORDER BY ach_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS payout_ytd,
       sum(budget) OVER (PARTITION BY network_cd, fiscal_year ORDER BY ach_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS budget_ytd
FROM m
