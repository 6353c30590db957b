-- needs: prevalence_adjustment, threshold_scores, list_adjustment
WITH j AS (
    SELECT a.ach_date, a.network_cd, a.ind_code, t.score, t.score_proj,
           CAST(s.points AS DOUBLE) * la.list_adj * a.prev_adj * CAST(s.point_value AS DOUBLE) AS base
    FROM prevalence_adjustment a
    JOIN threshold_scores t ON a.ach_date = t.ach_date AND a.network_cd = t.network_cd AND a.ind_code = t.ind_code
    LEFT JOIN list_adjustment la ON a.network_cd = la.network_cd
    LEFT JOIN scheme_rules s ON a.ind_code = s.ind_code
)
SELECT ach_date, network_cd, ind_code, score * base AS payout, score_proj * base AS payout_proj,
       0.9 * base AS budget,
       CASE WHEN score IS NULL THEN -1 WHEN score = 0 THEN 0
            WHEN score < 0.1 THEN 1 WHEN score < 0.2 THEN 2 WHEN score < 0.3 THEN 3
            WHEN score < 0.4 THEN 4 WHEN score < 0.5 THEN 5 WHEN score < 0.6 THEN 6
            WHEN score < 0.7 THEN 7 WHEN score < 0.8 THEN 8 WHEN score < 0.9 THEN 9 ELSE 10 END AS band
FROM j
