-- needs: group_panel
WITH d AS (
    SELECT ach_date, ach_date // 10000 AS y, (ach_date // 100) % 100 AS m
    FROM (SELECT DISTINCT ach_date FROM group_panel)
), f AS (
    SELECT *, CASE WHEN m >= 4 THEN y ELSE y - 1 END AS fy, ((m - 4 + 12) % 12) + 1 AS fm FROM d
)
SELECT ach_date,
       printf('%02d/%02d', fy % 100, (fy + 1) % 100) AS fiscal_year,
       CAST(ach_date // 100 AS INTEGER) AS ym,
       printf('%04d_%02d', y, m) AS y_m,
       CAST(1 - row_number() OVER (ORDER BY ach_date DESC) AS INTEGER) AS "offset",
       CAST(fm AS INTEGER) AS fiscal_month,
       upper(strftime(make_date(CAST(y AS BIGINT), CAST(m AS BIGINT), 1), '%b')) AS month_nm,
       CAST(12 - fm AS INTEGER) AS months_to_ye
FROM f
