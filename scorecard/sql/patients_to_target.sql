-- needs: payouts, group_panel, threshold_scores, date_dimension
SELECT o.network_cd, o.ind_code, g.num, g.den,
       CASE WHEN g.num IS NOT NULL AND g.den > 0 THEN round(greatest(s.lower * g.den - g.num, 0), 6) END AS to_start,
       CASE WHEN g.num IS NOT NULL AND g.den > 0 THEN round(greatest(s.upper * g.den - g.num, 0), 6) END AS to_full,
       (1 - t.score) * o.budget / 0.9 AS money_open, (1 - t.score_proj) * o.budget / 0.9 AS money_open_proj
FROM payouts o
JOIN date_dimension d ON o.ach_date = d.ach_date AND d."offset" = 0
JOIN group_panel g ON o.ach_date = g.ach_date AND o.network_cd = g.network_cd AND o.ind_code = g.ind_code
JOIN threshold_scores t ON o.ach_date = t.ach_date AND o.network_cd = t.network_cd AND o.ind_code = t.ind_code
LEFT JOIN scheme_rules s ON o.ind_code = s.ind_code
