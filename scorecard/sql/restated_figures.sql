-- needs: ingest_submissions, build_organisation, group_panel, group_achievement
WITH s AS (
    SELECT i.*, strptime(i.submit_date || ' ' || i.submit_time, '%d/%m/%Y %H:%M:%S') AS sent,
           CAST(strftime(strptime(i.submit_date, '%d/%m/%Y'), '%Y%m%d') AS INTEGER) <= e.taken_on AS held
    FROM ingest_submissions i JOIN extracts e ON i.ach_date = e.report_date
), k AS (
    SELECT org_code, ach_date, src_code, field_name,
           bool_or(last_submission = 'Y') AND NOT bool_or(last_submission = 'Y' AND held) AS came_later,
           max(sent) FILTER (WHERE held AND last_submission = 'N') AS latest
    FROM s GROUP BY ALL
), a AS (
    SELECT s.ach_date, s.org_code, s.field_name, s.src_code, s.value
    FROM s JOIN k ON s.org_code = k.org_code AND s.ach_date = k.ach_date AND s.src_code = k.src_code AND s.field_name = k.field_name
    WHERE s.held AND (s.last_submission = 'Y' OR s.submit_user_id = 'svc-central-loader'
                      OR (k.came_later AND s.last_submission = 'N' AND s.sent = k.latest))
      AND s.field_name <> 'Number of a by a clinician within booking days who in - category A category B.'
), f AS (
    SELECT a.ach_date, o.network_cd, r.ind_code,
           sum(a.value) FILTER (WHERE m.measure_type = 'NUM') AS num, sum(a.value) FILTER (WHERE m.measure_type = 'DEN') AS den
    FROM a JOIN (SELECT DISTINCT src_code, measure, measure_type FROM measure_dictionary) m
      ON a.src_code = m.src_code AND a.field_name = m.measure
    JOIN scheme_rules r ON r.src_code =
        CASE WHEN a.src_code = 'QX091' AND a.ach_date <= 20230331 THEN 'QX104'
             WHEN a.src_code = 'QX092' AND a.ach_date <= 20230331 THEN 'QX105' ELSE a.src_code END
    JOIN build_organisation o ON o.practice_cd = a.org_code
    GROUP BY ALL
)
SELECT g.ach_date, g.network_cd, g.ind_code, f.num AS num_first, f.den AS den_first,
       CASE WHEN f.den IS NULL THEN NULL WHEN f.den = 0 THEN 0.0 WHEN f.num / f.den > 1 THEN 1.0 ELSE f.num / f.den END AS rate_first,
       g.num AS num_now, g.den AS den_now, h.rate AS rate_now,
       CASE WHEN f.num IS NOT DISTINCT FROM g.num AND f.den IS NOT DISTINCT FROM g.den THEN 'same'
            WHEN f.den IS NULL AND g.den IS NOT NULL THEN 'late' ELSE 'changed' END AS status
FROM group_panel g JOIN extracts e ON g.ach_date = e.report_date
JOIN group_achievement h ON g.ach_date = h.ach_date AND g.network_cd = h.network_cd AND g.ind_code = h.ind_code
LEFT JOIN f ON g.ach_date = f.ach_date AND g.network_cd = f.network_cd AND g.ind_code = f.ind_code
