-- needs: group_sizes
SELECT network_cd,
       CASE WHEN network_list > 0 AND mean_list > 0 THEN network_list / mean_list ELSE 0.0 END AS list_adj
FROM group_sizes
