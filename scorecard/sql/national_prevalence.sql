-- needs: group_panel, group_sizes
SELECT p.ach_date, p.ind_code, sum(p.den) AS prev_num, CAST(sum(s.network_list) AS BIGINT) AS prev_den,
       sum(p.den) / nullif(CAST(sum(s.network_list) AS DOUBLE), 0) AS national_prev
FROM group_panel p LEFT JOIN group_sizes s ON p.network_cd = s.network_cd
WHERE p.den IS NOT NULL
GROUP BY p.ach_date, p.ind_code
