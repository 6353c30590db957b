-- needs: ingest_submissions
SELECT src_code, ach_date, count(*) AS rows FROM ingest_submissions
WHERE src_code IN ('QX091', 'QX092') AND ach_date > 20230331 GROUP BY src_code, ach_date
