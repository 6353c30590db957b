-- needs: report_date
WITH n AS (
    SELECT network_cd, sub_area_cd, sub_area_nm FROM networks
    WHERE close_date IS NULL OR close_date >= (SELECT report_date FROM report_date)
)
SELECT network_cd, sub_area_cd, sub_area_nm,
       CASE WHEN NOT EXISTS (SELECT 1 FROM org_lookup l WHERE l.sub_area_cd = n.sub_area_cd) THEN 'missing'
            ELSE 'name' END AS problem
FROM n
WHERE NOT EXISTS (SELECT 1 FROM org_lookup l WHERE l.sub_area_cd = n.sub_area_cd AND l.sub_area_nm = n.sub_area_nm)
