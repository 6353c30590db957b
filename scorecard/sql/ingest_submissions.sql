-- Scoped, typed history: seven allow-listed codes, the 24 month ends from April 2022 to March 2024.
SELECT quality_service, practice_nm, org_code, ach_date, src_code, field_name,
       CASE WHEN value = 'Y' THEN 1.0
            WHEN value = 'N' THEN 0.0
            WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE)
       END AS value,
       default_values_used, submit_user_id, submit_date, submit_time, last_submission
FROM submissions
WHERE src_code IN ('QX101', 'QX102', 'QX103', 'QX104', 'QX105', 'QX091', 'QX092')
  AND ach_date IN (SELECT CAST(strftime(last_day(d), '%Y%m%d') AS INTEGER)
                   FROM range(DATE '2022-04-01', DATE '2024-04-01', INTERVAL 1 MONTH) t(d))
