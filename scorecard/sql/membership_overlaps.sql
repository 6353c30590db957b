-- needs: report_date
SELECT practice_cd, count(DISTINCT network_cd) AS networks
FROM memberships
WHERE start_rel <= (SELECT report_date FROM report_date)
  AND (end_rel IS NULL OR end_rel >= (SELECT report_date FROM report_date))
GROUP BY practice_cd HAVING count(DISTINCT network_cd) > 1
