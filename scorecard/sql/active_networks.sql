-- needs: report_date
SELECT 'network' AS kind, network_cd, CAST(NULL AS VARCHAR) AS practice_cd FROM networks
WHERE close_date IS NULL OR close_date >= (SELECT report_date FROM report_date)
UNION ALL
SELECT 'membership' AS kind, network_cd, practice_cd FROM memberships
WHERE start_rel <= (SELECT report_date FROM report_date)
  AND (end_rel IS NULL OR end_rel >= (SELECT report_date FROM report_date))
