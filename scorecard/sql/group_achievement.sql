-- needs: group_panel
SELECT ach_date, network_cd, ind_code, num, den,
       CASE WHEN den IS NULL THEN NULL
            WHEN den = 0 THEN 0.0
            WHEN num / den > 1 THEN 1.0
            ELSE num / den END AS rate
FROM group_panel
