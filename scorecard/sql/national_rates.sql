-- needs: group_panel, date_dimension
SELECT p.ach_date, p.ind_code, d."offset", sum(p.num) / nullif(sum(p.den), 0) AS rate
FROM group_panel p JOIN date_dimension d ON p.ach_date = d.ach_date
WHERE p.submit_status AND d."offset" >= -3
GROUP BY p.ach_date, p.ind_code, d."offset"
