-- needs: ingest_submissions, build_organisation, report_date
WITH day AS (SELECT max(try_strptime(submit_date, '%d/%m/%Y'))::DATE AS clock FROM submissions),
due AS (
    SELECT DISTINCT e.report_date AS ach_date, e.taken_on, strptime(CAST(e.taken_on AS VARCHAR), '%Y%m%d')::DATE AS deadline
    FROM extracts e, report_date r, day WHERE e.report_date <= r.report_date
), sent AS (
    SELECT i.org_code AS practice_cd, s.ind_code, i.ach_date, min(try_strptime(i.submit_date, '%d/%m/%Y'))::DATE AS first, count(*) AS n
    FROM ingest_submissions i JOIN scheme_rules s ON s.src_code =
        CASE WHEN i.src_code = 'QX091' AND i.ach_date <= 20230331 THEN 'QX104'
             WHEN i.src_code = 'QX092' AND i.ach_date <= 20230331 THEN 'QX105' ELSE i.src_code END
    WHERE i.value IS NOT NULL
      AND i.field_name <> 'Number of a by a clinician within booking days who in - category A category B.'
      AND EXISTS (SELECT 1 FROM measure_dictionary m
                  WHERE m.src_code = i.src_code AND m.measure = i.field_name AND m.measure_type = 'DEN')
    GROUP BY ALL
)
SELECT p.practice_cd, i.ind_code, d.ach_date, d.taken_on AS deadline, CAST(strftime(s.first, '%Y%m%d') AS INTEGER) AS arrived_on,
       s.first - d.deadline AS days_late, CASE WHEN s.n IS NULL THEN 'open' ELSE 'closed' END AS status
FROM (SELECT DISTINCT practice_cd FROM build_organisation WHERE practice_cd IS NOT NULL) p
CROSS JOIN (SELECT DISTINCT ind_code FROM scheme_rules) i CROSS JOIN due d CROSS JOIN day
LEFT JOIN sent s ON s.practice_cd = p.practice_cd AND s.ind_code = i.ind_code AND s.ach_date = d.ach_date
WHERE day.clock > d.deadline AND (s.first IS NULL OR s.first > d.deadline)
