-- needs: group_panel, group_sizes, national_prevalence
WITH j AS (
    SELECT p.ach_date, p.network_cd, p.ind_code,
           CASE WHEN p.den > 0 AND s.network_list > 0 THEN p.den / s.network_list ELSE n.national_prev END AS network_prev,
           n.national_prev
    FROM group_panel p
    JOIN national_prevalence n ON p.ach_date = n.ach_date AND p.ind_code = n.ind_code
    LEFT JOIN group_sizes s ON p.network_cd = s.network_cd
)
SELECT *, CASE WHEN network_prev > 0 AND national_prev > 0 THEN network_prev / national_prev ELSE 0.0 END AS prev_adj
FROM j
