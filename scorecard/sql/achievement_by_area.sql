-- needs: group_panel, organisation_dimension
WITH m AS (SELECT DISTINCT network_cd, area_cd FROM organisation_dimension)
SELECT p.ach_date, m.area_cd, p.ind_code, sum(p.num) AS num, sum(p.den) AS den,
       sum(p.num) / nullif(sum(p.den), 0) AS rate
FROM group_panel p LEFT JOIN m ON p.network_cd = m.network_cd
WHERE p.submit_status
GROUP BY p.ach_date, m.area_cd, p.ind_code
