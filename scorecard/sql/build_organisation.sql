-- needs: report_date
WITH nets AS (
    SELECT * FROM networks WHERE close_date IS NULL OR close_date >= (SELECT report_date FROM report_date)
), mems AS (
    SELECT * FROM memberships
    WHERE start_rel <= (SELECT report_date FROM report_date)
      AND (end_rel IS NULL OR end_rel >= (SELECT report_date FROM report_date))
), hier AS (
    SELECT DISTINCT sub_area_cd, sub_area_nm, area_cd, area_nm, region_cd, region_nm FROM org_lookup
)
SELECT CAST((SELECT max(start_rel) FROM memberships) AS INTEGER) AS last_update,
       h.region_cd, h.region_nm, h.area_cd, h.area_nm, n.sub_area_cd, n.sub_area_nm,
       n.network_cd, n.network_nm, m.practice_cd, m.practice_nm
FROM nets n LEFT JOIN mems m ON n.network_cd = m.network_cd
LEFT JOIN hier h ON n.sub_area_cd = h.sub_area_cd
