-- needs: group_achievement, group_panel, year_end_projection, threshold_scores, group_sizes, prevalence_adjustment, list_adjustment, payouts
SELECT g.ach_date, g.network_cd, g.ind_code, g.num, g.den, p.pca, g.rate, y.proj, y.num_proj, y.den_proj,
       t.fiscal_year, t.lt, t.ut, t.score, t.score_proj, s.network_list, s.mean_list,
       a.network_prev, a.national_prev, la.list_adj, a.prev_adj, o.payout, o.budget, o.payout_proj, o.band
FROM prevalence_adjustment a
JOIN group_achievement g ON a.ach_date = g.ach_date AND a.network_cd = g.network_cd AND a.ind_code = g.ind_code
JOIN group_panel p ON a.ach_date = p.ach_date AND a.network_cd = p.network_cd AND a.ind_code = p.ind_code
JOIN year_end_projection y ON a.ach_date = y.ach_date AND a.network_cd = y.network_cd AND a.ind_code = y.ind_code
JOIN threshold_scores t ON a.ach_date = t.ach_date AND a.network_cd = t.network_cd AND a.ind_code = t.ind_code
JOIN payouts o ON a.ach_date = o.ach_date AND a.network_cd = o.network_cd AND a.ind_code = o.ind_code
LEFT JOIN group_sizes s ON a.network_cd = s.network_cd
LEFT JOIN list_adjustment la ON a.network_cd = la.network_cd
