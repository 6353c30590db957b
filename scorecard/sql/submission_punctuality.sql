-- needs: ingest_submissions, build_organisation, report_date
WITH due AS (
    SELECT e.report_date AS ach_date, e.taken_on FROM extracts e, report_date r WHERE e.report_date <= r.report_date
), sent AS (
    SELECT i.org_code AS practice_cd, s.ind_code, i.ach_date,
           coalesce(CAST(strftime(try_strptime(i.submit_date, '%d/%m/%Y'), '%Y%m%d') AS INTEGER) <= d.taken_on, false) AS in_time
    FROM ingest_submissions i JOIN due d ON i.ach_date = d.ach_date
    JOIN scheme_rules s ON s.src_code =
        CASE WHEN i.src_code = 'QX091' AND i.ach_date <= 20230331 THEN 'QX104'
             WHEN i.src_code = 'QX092' AND i.ach_date <= 20230331 THEN 'QX105' ELSE i.src_code END
    WHERE i.value IS NOT NULL
      AND i.field_name <> 'Number of a by a clinician within booking days who in - category A category B.'
      AND EXISTS (SELECT 1 FROM measure_dictionary m
                  WHERE m.src_code = i.src_code AND m.measure = i.field_name AND m.measure_type = 'DEN')
), cells AS (
    SELECT practice_cd, ind_code, ach_date, bool_or(in_time) AS in_time FROM sent GROUP BY ALL
)
SELECT p.practice_cd, i.ind_code, count(*) AS periods, count(*) FILTER (WHERE c.in_time) AS on_time,
       count(*) FILTER (WHERE NOT c.in_time) AS late, count(*) FILTER (WHERE c.in_time IS NULL) AS never
FROM (SELECT DISTINCT practice_cd FROM build_organisation WHERE practice_cd IS NOT NULL) p
CROSS JOIN (SELECT DISTINCT ind_code FROM scheme_rules) i CROSS JOIN due d
LEFT JOIN cells c ON c.practice_cd = p.practice_cd AND c.ind_code = i.ind_code AND c.ach_date = d.ach_date
GROUP BY p.practice_cd, i.ind_code
