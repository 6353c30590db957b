-- needs: report_date
WITH nets AS (
    SELECT * FROM networks WHERE close_date IS NULL OR close_date >= (SELECT report_date FROM report_date)
), mems AS (
    SELECT * FROM memberships
    WHERE start_rel <= (SELECT report_date FROM report_date)
      AND (end_rel IS NULL OR end_rel >= (SELECT report_date FROM report_date))
)
SELECT (SELECT max(extract_date) FROM list_sizes) AS last_update,
       n.sub_area_cd, n.sub_area_nm, n.network_cd, n.network_nm, m.practice_cd, m.practice_nm,
       CAST(l.patients AS BIGINT) AS list_size
FROM nets n LEFT JOIN mems m ON n.network_cd = m.network_cd
LEFT JOIN list_sizes l ON m.practice_cd = l.practice_cd
